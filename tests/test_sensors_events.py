import datetime
import tempfile

import numpy as np
import pytest
from support import assert_matches_sql, rows_of

from ridgeline.operators import cluster as cl
from ridgeline.plans import events as E
from ridgeline.plans import sensors as S


@pytest.mark.parametrize("name", ["heart_rate_cluster_summary", "heart_rate_percentiles", "latest_readings"])
def test_sensor_tables_match_sql(spark, medium, name):
    assert_matches_sql(getattr(S, name)(spark, medium), medium, getattr(S, name.upper() + "_SQL"))


def test_ingest_readings_matches_sql_and_restarts_without_duplicates(spark, medium):
    out = tempfile.mkdtemp(prefix="ingest-")
    first = S.ingest_readings(spark, medium, out_dir=out)
    assert_matches_sql(first, medium, S.INGEST_READINGS_SQL)
    again = S.ingest_readings(spark, medium, out_dir=out)
    assert again.count() == first.count()
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert quarantined.join(again, "reading_id").count() == 0


def test_sessions_stream_equals_sql_and_batch(spark, medium):
    assert_matches_sql(E.sessionize_events(spark, medium), medium, E.SESSIONIZE_EVENTS_SQL)
    assert_matches_sql(E.sessionize_events_batch(spark, medium), medium, E.SESSIONIZE_EVENTS_SQL)


def test_session_gap_of_exactly_five_minutes_splits(spark):
    base = datetime.datetime(2026, 3, 2, 12, 0, 0)
    rows = [(1, base, 7, "view", 1.0, None), (2, base + datetime.timedelta(seconds=299), 7, "view", 1.0, None),
            (3, base + datetime.timedelta(seconds=599), 7, "view", 1.0, None),
            (3, base + datetime.timedelta(seconds=599), 7, "view", 1.0, None),
            (4, None, 7, "view", 1.0, None), (5, base, None, "view", 1.0, None)]
    folder = tempfile.mkdtemp(prefix="events-")
    df = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string")
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/events.parquet")
    got = sorted((r.n_events, r.session_start) for r in E.sessionize_events(spark, folder).collect())
    assert got == [(1, base + datetime.timedelta(seconds=599)), (2, base)]
    assert sorted(rows_of(E.sessionize_events_batch(spark, folder))) == sorted(rows_of(E.sessionize_events(spark, folder)))


def test_a_late_event_in_a_later_run_joins_its_session(spark, tmp_path):
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    base = datetime.datetime(2026, 3, 20)
    schema = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"
    for seconds in ([0, 500], [86400 * 10], [250, 0]):
        rows = [(s, base + datetime.timedelta(seconds=s), 1, "click", 1.0, None) for s in seconds]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/events.parquet")
        got = rows_of(E.sessionize_events(spark, folder, out))
        assert got == rows_of(E.sessionize_events_batch(spark, folder))
    assert sorted(r[3] for r in got) == [1, 3]


def test_refine_centres_equals_numpy(spark):
    rng = np.random.default_rng(5)
    xs = np.concatenate([rng.normal(60, 3, 200), rng.normal(100, 5, 150), rng.normal(150, 4, 50)])
    df = spark.createDataFrame([(i, float(x)) for i, x in enumerate(xs)], "reading_id long, hr double")
    init = [float(x) for x in xs[:5]]
    centres, stats, done = cl.refine_centres_1d(df, "hr", init, 50, 1e-9)
    c = np.array(init)
    for it in range(50):
        lab = np.argmin((xs[:, None] - c[None, :]) ** 2, axis=1)
        new = np.array([xs[lab == i].mean() if (lab == i).any() else c[i] for i in range(5)])
        shift = sum(min((o - n) ** 2 for n in new) for o in c)
        c = new
        if shift <= 1e-9:
            break
    assert done == it + 1
    assert np.allclose(centres, c, atol=1e-9)
    assert sum(s[0] for s in stats.values()) == len(xs)


def test_heart_rate_points_drop_invalid_rows(spark):
    t = datetime.datetime(2026, 3, 2)
    rows = [(1, 1, "heart_rate", t, [70.0]), (1, 1, "heart_rate", t, [70.0]), (2, 1, "heart_rate", t, [0.0]),
            (3, 1, "heart_rate", t, [float("nan")]), (4, 1, "heart_rate", t, None), (5, 1, "heart_rate", t, []),
            (6, 1, "heart_rate", t, [80.0, 1.0]), (7, 1, "light", t, [5.0]), (8, 2, "heart_rate", t, [float("inf")])]
    df = spark.createDataFrame(rows, "reading_id long, device_id long, sensor string, ts timestamp, sensor_values array<double>")
    assert [r.reading_id for r in S.heart_rate_points(df).collect()] == [1]
    reasons = {r.reading_id: r.reason for r in df.dropDuplicates(["reading_id"]).select("reading_id", S.reading_rejection().alias("reason")).collect()}
    assert reasons == {1: None, 2: "no heart rate", 3: "non-finite value", 4: "missing values", 5: "missing values",
                       6: "wrong value count", 7: None, 8: "non-finite value"}


def test_weighted_values_refine_like_points(spark, medium):
    points = S.heart_rate_points(S.read_table(spark, medium, "readings")).select("reading_id", "hr")
    init = S._initial_centres(points, 5)
    plain = cl.refine_centres_1d(points, "hr", init)
    weighted = cl.refine_centres_1d(cl.value_counts(points, "hr"), "hr", init, weight="w")
    assert plain[2] == weighted[2]
    assert np.allclose(plain[0], weighted[0], atol=1e-9)
    assert {i: s[0] for i, s in plain[1].items()} == {i: s[0] for i, s in weighted[1].items()}


def test_heart_rate_kmeans_laws(spark, medium):
    got = S.heart_rate_kmeans(spark, medium).orderBy("cluster").collect()
    points = S._points(spark, medium)
    assert sum(r.size for r in got) == points.count()
    centres = [r.centre for r in got]
    assert centres == sorted(centres)
    stats = cl.centroids_1d(points, "hr", centres)
    for i, (size, mean, _) in stats.items():
        assert size == got[i].size
        assert abs(mean - centres[i]) < 0.01
