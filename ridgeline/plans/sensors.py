"""Sensor jobs: validated ingestion, latest value per device and sensor, and heart-rate clustering.

Readings delivered twice share a reading_id and are copies. Heart-rate points are the
distinct heart-rate readings holding exactly one finite value above 0 (0 means the
watch had no skin contact).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import cluster as cl
from ..operators.intervals import latest_known
from ..session import run_folder
from ..sources.tables import SCHEMAS, read_stream, read_table
from ..streaming import runner

# Number of values each sensor sends per reading.
EXPECTED_VALUES = {"heart_rate": 1, "accelerometer": 3, "gyroscope": 3, "step_counter": 1, "light": 1}
READING_COLUMNS = ["reading_id", "device_id", "sensor", "ts", "sensor_values"]


def heart_rate_points(readings: DataFrame) -> DataFrame:
    """reading_id, device_id, hr: one row per distinct valid heart-rate reading."""
    v = F.col("sensor_values")
    hr = v[0]
    return (
        readings.where(
            (F.col("sensor") == "heart_rate") & (F.size(v) == 1) & ~F.isnan(hr)
            & (hr > 0) & (hr < float("inf"))
        )
        .select("reading_id", "device_id", hr.alias("hr"))
        .dropDuplicates(["reading_id"])
    )


_POINTS_SQL = """
p AS (SELECT reading_id, any_value(device_id) AS device_id, any_value(sensor_values) AS v FROM readings
      WHERE sensor = 'heart_rate' GROUP BY reading_id),
pts AS (SELECT reading_id, device_id, v[1] AS hr FROM p WHERE len(v) = 1 AND isfinite(v[1]) AND v[1] > 0)
"""


def reading_rejection(sensor: str = "sensor", values: str = "sensor_values") -> F.Column:
    """Why a reading is rejected, or null when it is valid."""
    v = F.col(values)
    expected = F.lit(None).cast("int")
    for name, n in EXPECTED_VALUES.items():
        expected = F.when(F.col(sensor) == name, F.lit(n)).otherwise(expected)
    bad_number = F.exists(v, lambda x: F.isnan(x) | (F.abs(x) == float("inf")))
    return (
        F.when(expected.isNull(), "unknown sensor")
        .when(v.isNull() | (F.size(v) == 0), "missing values")
        .when(F.size(v) != expected, "wrong value count")
        .when(bad_number, "non-finite value")
        .when((F.col(sensor) == "heart_rate") & (v[0] <= 0), "no heart rate")
    )


def ingest_readings(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the readings, drop redeliveries, quarantine invalid ones and append the valid readings.

    Deduplication keeps one key per reading_id in the state store, so a redelivery is
    dropped however late it comes. Each batch's valid and rejected readings go to
    batch-numbered folders, which makes a replayed batch overwrite its first attempt.
    """
    out = run_folder(spark, "ingest_readings", out_dir)
    runner.use_rocksdb_state(spark)
    stream = read_stream(spark, base_dir, "readings", max_files_per_trigger).select(*READING_COLUMNS)
    tagged = stream.dropDuplicates(["reading_id"]).withColumn("reason", reading_rejection())

    def on_batch(df: DataFrame, batch_id: int) -> None:
        df.persist()
        runner.write_batch(df.where("reason IS NULL").drop("reason"), f"{out}/readings", batch_id)
        runner.write_batch(df.where("reason IS NOT NULL"), f"{out}/quarantine", batch_id)
        df.unpersist()

    runner.run_to_end(tagged, f"{out}/_checkpoint", on_batch)
    return runner.read_batches(spark, f"{out}/readings", _reading_schema())


def _reading_schema() -> T.StructType:
    return T.StructType([f for f in SCHEMAS["readings"].fields if f.name in READING_COLUMNS])


INGEST_READINGS_SQL = """
WITH r AS (SELECT reading_id, any_value(device_id) AS device_id, any_value(sensor) AS sensor, any_value(ts) AS ts,
                  any_value(sensor_values) AS sensor_values FROM readings GROUP BY reading_id),
x AS (SELECT *, CASE sensor WHEN 'heart_rate' THEN 1 WHEN 'accelerometer' THEN 3 WHEN 'gyroscope' THEN 3
                 WHEN 'step_counter' THEN 1 WHEN 'light' THEN 1 END AS expected FROM r)
SELECT reading_id, device_id, sensor, ts, sensor_values FROM x
WHERE expected IS NOT NULL AND sensor_values IS NOT NULL AND len(sensor_values) = expected
  AND len(list_filter(sensor_values, lambda v: NOT isfinite(v))) = 0
  AND NOT (sensor = 'heart_rate' AND sensor_values[1] <= 0)
"""


def latest_of(readings: DataFrame) -> DataFrame:
    """Per (device_id, sensor), the reading with the largest (ts, reading_id)."""
    order = F.struct("ts", "reading_id")
    return readings.groupBy("device_id", "sensor").agg(
        F.max_by(F.struct("reading_id", "ts", "sensor_values"), order).alias("r")
    ).select("device_id", "sensor", "r.reading_id", "r.ts", "r.sensor_values")


def latest_readings(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest reading per device and sensor, kept in streaming state and emitted as it changes.

    The stream runs in update mode: each batch writes only the keys whose latest reading
    changed. Since the latest reading of a key only moves forward, the current table is
    the latest of all emitted rows per key.
    """
    out = run_folder(spark, "latest_readings", out_dir)
    stream = read_stream(spark, base_dir, "readings", max_files_per_trigger).select(*READING_COLUMNS)
    runner.run_to_end(latest_of(stream), f"{out}/_checkpoint",
                      lambda df, bid: runner.write_batch(df, f"{out}/updates", bid), output_mode="update")
    updates = runner.read_batches(spark, f"{out}/updates", latest_of(read_table(spark, base_dir, "readings")).schema)
    return latest_of(updates).select("device_id", "sensor", "reading_id", "ts", "sensor_values")


LATEST_READINGS_SQL = """
SELECT device_id, sensor, reading_id, ts, sensor_values FROM readings
QUALIFY row_number() OVER (PARTITION BY device_id, sensor ORDER BY ts DESC, reading_id DESC) = 1
"""


def _points(spark: SparkSession, base_dir: str) -> DataFrame:
    return heart_rate_points(read_table(spark, base_dir, "readings"))


def heart_rate_kmeans(spark: SparkSession, base_dir: str, k: int = 5, max_iter: int = 50, seed: int = 1,
                      out_dir: str | None = None) -> DataFrame:
    """k-means of heart rates into ``k`` levels; clusters numbered by centre ascending, with sizes.

    Saves the model and a report with its cost below the run folder.
    """
    out = run_folder(spark, "heart_rate_kmeans", out_dir)
    # equal heart rates are one weighted row, which leaves the k-means objective unchanged
    values = cl.value_counts(_points(spark, base_dir), "hr").select(F.array("hr").alias("features"), "hr", "w").persist()
    try:
        # a few seeds over the small weighted table, keeping the fit of lowest cost, guard
        # against a poor local optimum of the initialization
        fits = [cl.fit_kmeans(values, "features", k, max_iter, seed + i, weight="w") for i in range(3)]
        model = min(fits, key=lambda m: m.summary.trainingCost)
        model.write().overwrite().save(f"{out}/model")
        centres = sorted(float(c[0]) for c in model.clusterCenters())
        stats = cl.centroids_1d(values, "hr", centres, weight="w")
        cost = float(sum(s[2] for s in stats.values()))
        report = {"cost": cost, "training_cost": model.summary.trainingCost, "iterations": model.summary.numIter}
        spark.createDataFrame([(json.dumps(report),)], "report string").write.mode("overwrite").text(f"{out}/report")
    finally:
        values.unpersist()
    rows = [(i, c, int(stats.get(i, (0, None, 0.0))[0])) for i, c in enumerate(centres)]
    return spark.createDataFrame(rows, "cluster int, centre double, size bigint")


def _initial_centres(points: DataFrame, k: int) -> list[float]:
    first = points.orderBy("reading_id").limit(k).collect()
    if len(first) < k:
        raise ValueError(f"need at least {k} heart-rate points, found {len(first)}")
    return [float(r["hr"]) for r in first]


def refine_heart_rate_centres(spark: SparkSession, base_dir: str, k: int = 5, max_iter: int = 50,
                              tol: float = 1e-9) -> DataFrame:
    """Lloyd iterations from the first ``k`` points by reading_id until the centres stop moving."""
    points = _points(spark, base_dir).select("reading_id", "hr")
    initial = _initial_centres(points, k)
    values = cl.value_counts(points, "hr").persist()
    try:
        centres, stats, done = cl.refine_centres_1d(values, "hr", initial, max_iter, tol, weight="w")
    finally:
        values.unpersist()
    rows = [(i, c, int(stats.get(i, (0,))[0]), done) for i, c in enumerate(centres)]
    return spark.createDataFrame(rows, "cluster int, centre double, size bigint, iterations int")


def heart_rate_cluster_summary(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Assign heart rates to the first ``k`` points' values; size, mean and cost per cluster."""
    points = _points(spark, base_dir).select("reading_id", "hr")
    centres = _initial_centres(points, k)
    assigned = points.select(F.col("hr"), cl.nearest_1d(F.col("hr"), centres).alias("n"))
    stats = assigned.groupBy(F.col("n.cluster").alias("cluster")).agg(
        F.count(F.lit(1)).alias("size"), F.avg("hr").alias("mean"), F.sum("n.distance").alias("cost")
    )
    ids = spark.createDataFrame(list(enumerate(centres)), "cluster int, centre double")
    return ids.join(stats, "cluster", "left").select(
        "cluster", "centre", F.coalesce("size", F.lit(0).cast("bigint")).alias("size"), "mean",
        F.coalesce("cost", F.lit(0.0)).alias("cost"),
    )


HEART_RATE_CLUSTER_SUMMARY_SQL = f"""
WITH {_POINTS_SQL},
c AS (SELECT CAST(row_number() OVER (ORDER BY reading_id) - 1 AS INTEGER) AS cluster, hr AS centre
      FROM pts ORDER BY reading_id LIMIT 5),
a AS (SELECT p.reading_id, p.hr, c.cluster, (p.hr - c.centre) * (p.hr - c.centre) AS d FROM pts p, c
      QUALIFY row_number() OVER (PARTITION BY p.reading_id ORDER BY d, c.cluster) = 1)
SELECT c.cluster, c.centre, count(a.hr) AS size, avg(a.hr) AS mean, coalesce(sum(a.d), 0) AS cost
FROM c LEFT JOIN a USING (cluster) GROUP BY c.cluster, c.centre
"""


def heart_rate_percentiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile heart rate per device, from mergeable quantile sketches.

    ``accuracy`` bounds the rank error at n / accuracy; the default keeps it well
    inside one percent of each device's point count.
    """
    p = _points(spark, base_dir)
    return p.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("hr", [0.5, 0.95], accuracy).alias("q"),
    ).select("device_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


HEART_RATE_PERCENTILES_SQL = f"""
WITH {_POINTS_SQL},
r AS (SELECT device_id, hr, row_number() OVER (PARTITION BY device_id ORDER BY hr) AS rk,
             count(*) OVER (PARTITION BY device_id) AS n FROM pts)
SELECT device_id, any_value(n) AS n,
       min(hr) FILTER (WHERE rk = CAST(ceil(0.5 * n) AS BIGINT)) AS p50,
       min(hr) FILTER (WHERE rk = CAST(ceil(0.95 * n) AS BIGINT)) AS p95
FROM r GROUP BY device_id
"""


def heart_rate_context(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid heart-rate reading with what the device's other sensors had last reported by then.

    Acceleration and rotation are lengths of their vectors. Of readings at the same time the one
    with the larger id is the later. A sensor that had not reported anything valid gives null.
    """
    readings = read_table(spark, base_dir, "readings").dropDuplicates(["reading_id"])
    v = F.col("sensor_values")
    valid = readings.where(reading_rejection().isNull() & ~F.exists(v, lambda x: x.isNull()))
    length = F.sqrt(v[0] * v[0] + v[1] * v[1] + v[2] * v[2])
    known = {"acceleration": ("accelerometer", length), "rotation": ("gyroscope", length), "steps": ("step_counter", v[0]), "light": ("light", v[0])}
    is_heart = F.col("sensor") == "heart_rate"
    rows = valid.where(is_heart | (F.col("ts").isNotNull() & F.col("device_id").isNotNull())).select(
        "reading_id", "device_id", "ts", is_heart.alias("_heart"), F.to_date("ts").alias("_day"), F.when(is_heart, v[0]).alias("heart_rate"),
        *[F.when(F.col("sensor") == sensor, value).alias(name) for name, (sensor, value) in known.items()])
    # at equal times heart rates come last, so that they see all other sensors
    found = latest_known(rows, "device_id", "_day", ["ts", "_heart", "reading_id"], list(known))
    return found.where("_heart").select("reading_id", "device_id", "ts", "heart_rate", *known)


HEART_RATE_CONTEXT_SQL = f"""
WITH u AS ({INGEST_READINGS_SQL}),
w AS (SELECT device_id, sensor, ts, arg_max(sensor_values, reading_id) AS v FROM u GROUP BY device_id, sensor, ts)
SELECT h.reading_id, h.device_id, h.ts, h.sensor_values[1] AS heart_rate,
       sqrt(a.v[1] * a.v[1] + a.v[2] * a.v[2] + a.v[3] * a.v[3]) AS acceleration,
       sqrt(g.v[1] * g.v[1] + g.v[2] * g.v[2] + g.v[3] * g.v[3]) AS rotation, s.v[1] AS steps, l.v[1] AS light
FROM (SELECT * FROM u WHERE sensor = 'heart_rate') h
ASOF LEFT JOIN (SELECT * FROM w WHERE sensor = 'accelerometer') a ON h.device_id = a.device_id AND h.ts >= a.ts
ASOF LEFT JOIN (SELECT * FROM w WHERE sensor = 'gyroscope') g ON h.device_id = g.device_id AND h.ts >= g.ts
ASOF LEFT JOIN (SELECT * FROM w WHERE sensor = 'step_counter') s ON h.device_id = s.device_id AND h.ts >= s.ts
ASOF LEFT JOIN (SELECT * FROM w WHERE sensor = 'light') l ON h.device_id = l.device_id AND h.ts >= l.ts
"""
