"""Studio jobs: member registration, lookups, booking decisions, key checks and calendar intervals.

Bookings are half-open intervals [start_ts, end_ts) in UTC. The active intervals
(status pending 1 or approved 2, after cleaning) feed conflicts, slots, runs and peaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import intervals as iv
from ..operators import relational as rel
from ..session import run_folder
from ..sources.tables import read_table

MEMBER_COLUMNS = ["user_id", "first_name", "last_name", "is_admin", "priority", "submitted_at"]


def roster(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(roster, rejected): the first submission of each login, with defaults; later ones rejected."""
    order = [F.col("submitted_at"), F.col("first_name"), F.col("last_name"), F.col("priority").asc_nulls_last()]
    return rel.insert_first(members.select(*MEMBER_COLUMNS), "user_id", order, {"is_admin": False, "priority": 0})


def member_roster(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Register members: write the roster table and the rejected submissions."""
    table, rejected = roster(read_table(spark, base_dir, "members"))
    out = run_folder(spark, "member_roster", out_dir)
    table.write.mode("overwrite").parquet(f"{out}/roster")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/roster")


MEMBER_ROSTER_SQL = """
SELECT user_id, first_name, last_name, coalesce(is_admin, false) AS is_admin, coalesce(priority, 0) AS priority,
       submitted_at
FROM members
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY submitted_at, first_name, last_name, priority NULLS LAST) = 1
"""


def member_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The member row of each login used in bookings, when exactly one submitted row matches."""
    members = read_table(spark, base_dir, "members").select("user_id", "first_name", "last_name", "is_admin", "priority")
    return rel.unique_matches(members, read_table(spark, base_dir, "bookings"), "user_id")


MEMBER_LOOKUP_SQL = """
SELECT user_id, first_name, last_name, is_admin, priority FROM members
WHERE user_id IN (SELECT user_id FROM bookings)
  AND user_id IN (SELECT user_id FROM members GROUP BY user_id HAVING count(*) = 1)
"""


def pending_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pending bookings with the requesting member's priority from the roster."""
    table, _ = roster(read_table(spark, base_dir, "members"))
    b = read_table(spark, base_dir, "bookings").where(F.col("status") == 1)
    return b.join(table.select("user_id", "priority"), "user_id").select(
        "booking_id", "studio_id", "start_ts", "end_ts", "user_id", "requested_at", "priority"
    )


PENDING_BOOKINGS_SQL = f"""
WITH r AS ({MEMBER_ROSTER_SQL})
SELECT booking_id, studio_id, start_ts, end_ts, b.user_id, requested_at, r.priority
FROM bookings b JOIN r ON b.user_id = r.user_id WHERE b.status = 1
"""

BOOKING_COLUMNS = ["booking_id", "studio_id", "start_ts", "end_ts", "user_id", "status", "requested_at"]


def decide(bookings: DataFrame, decisions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(snapshot, ignored): apply the latest valid decision per booking; decline wins a tie."""
    known = bookings.select("booking_id").distinct()
    tagged = decisions.join(known.withColumn("_known", F.lit(True)), "booking_id", "left").withColumn(
        "reason",
        F.when(F.col("decision").isNull() | ~F.col("decision").isin("approve", "decline"), "invalid decision")
        .when(F.col("_known").isNull(), "unknown booking"),
    ).drop("_known")
    valid = tagged.where(F.col("reason").isNull())
    latest = rel.latest_decision(valid, "booking_id", "decided_at", "decision", "decline")
    snap = bookings.join(latest, "booking_id", "left").withColumn(
        "status",
        F.when(F.col("decision") == "approve", F.lit(2)).when(F.col("decision") == "decline", F.lit(-1))
        .otherwise(F.col("status")).cast("int"),
    )
    return snap.select(*BOOKING_COLUMNS), tagged.where(F.col("reason").isNotNull())


def apply_booking_decisions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge admin decisions into the bookings; write the snapshot and the ignored decisions."""
    snap, ignored = decide(read_table(spark, base_dir, "bookings"), read_table(spark, base_dir, "decisions"))
    out = run_folder(spark, "apply_booking_decisions", out_dir)
    snap.write.mode("overwrite").parquet(f"{out}/bookings")
    ignored.write.mode("overwrite").parquet(f"{out}/ignored")
    return spark.read.parquet(f"{out}/bookings")


APPLY_BOOKING_DECISIONS_SQL = """
WITH v AS (SELECT * FROM decisions WHERE decision IN ('approve', 'decline')
           AND booking_id IN (SELECT booking_id FROM bookings)),
l AS (SELECT booking_id, decision FROM v
      QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY decided_at DESC, decision = 'decline' DESC) = 1)
SELECT b.booking_id, studio_id, start_ts, end_ts, user_id,
       CAST(CASE l.decision WHEN 'approve' THEN 2 WHEN 'decline' THEN -1 ELSE b.status END AS INTEGER) AS status,
       requested_at
FROM bookings b LEFT JOIN l USING (booking_id)
"""


def booking_constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings breaking the primary-key, not-null or member foreign-key rules."""
    table, _ = roster(read_table(spark, base_dir, "members"))
    return rel.key_violations(
        read_table(spark, base_dir, "bookings"), "booking_id", {"studio_id": "null_studio", "user_id": "null_user"},
        table, "user_id",
    )


BOOKING_CONSTRAINT_VIOLATIONS_SQL = """
SELECT DISTINCT booking_id, rule FROM (
  SELECT booking_id, 'duplicate_key' AS rule FROM bookings GROUP BY booking_id HAVING count(*) > 1
  UNION ALL SELECT booking_id, 'null_studio' FROM bookings WHERE studio_id IS NULL
  UNION ALL SELECT booking_id, 'null_user' FROM bookings WHERE user_id IS NULL
  UNION ALL SELECT booking_id, 'unknown_user' FROM bookings
            WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM members))
"""


def cleaned(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    b = read_table(spark, base_dir, "bookings").select("booking_id", "studio_id", "user_id", "status", "start_ts", "end_ts")
    return iv.clean_intervals(b)


def clean_booking_intervals(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid half-open booking intervals; a missing end is filled, impossible ones quarantined."""
    kept, rejected = cleaned(spark, base_dir)
    out = run_folder(spark, "clean_booking_intervals", out_dir)
    kept.write.mode("overwrite").parquet(f"{out}/intervals")
    rejected.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/intervals")


CLEAN_BOOKING_INTERVALS_SQL = """
SELECT booking_id, studio_id, user_id, status, start_ts, coalesce(end_ts, start_ts + INTERVAL 1 DAY) AS end_ts,
       end_ts IS NULL AS filled_end
FROM bookings WHERE start_ts IS NOT NULL AND coalesce(end_ts, start_ts + INTERVAL 1 DAY) > start_ts
"""

ACTIVE_SQL = f"SELECT * FROM ({CLEAN_BOOKING_INTERVALS_SQL}) WHERE status IN (1, 2)"


def active_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    kept, _ = cleaned(spark, base_dir)
    return kept.where(F.col("status").isin(1, 2))


def booking_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of active bookings of one studio whose times overlap, typed by how they overlap."""
    pairs = iv.overlapping_pairs(active_intervals(spark, base_dir), "studio_id", "booking_id")
    return pairs.select(
        F.col("a_studio_id").alias("studio_id"), F.col("a_booking_id").alias("booking_a"),
        F.col("b_booking_id").alias("booking_b"),
        iv.conflict_kind(F.col("a_start_ts"), F.col("a_end_ts"), F.col("b_start_ts"), F.col("b_end_ts")).alias("kind"),
    )


BOOKING_CONFLICTS_SQL = f"""
WITH a AS ({ACTIVE_SQL})
SELECT x.studio_id, x.booking_id AS booking_a, y.booking_id AS booking_b,
  CASE WHEN (x.start_ts <= y.start_ts AND y.end_ts <= x.end_ts) OR (y.start_ts <= x.start_ts AND x.end_ts <= y.end_ts)
       THEN 'inside' WHEN y.start_ts < x.start_ts THEN 'over_start' ELSE 'over_end' END AS kind
FROM a x JOIN a y ON x.studio_id = y.studio_id AND x.booking_id < y.booking_id
  AND x.start_ts < y.end_ts AND y.start_ts < x.end_ts
"""


def slot_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active bookings per studio and 15-minute slot between 08:00 and 18:00, by week and day."""
    return iv.slot_counts(active_intervals(spark, base_dir), "studio_id")


SLOT_OCCUPANCY_SQL = f"""
WITH a AS ({ACTIVE_SQL}),
s AS (SELECT studio_id, unnest(generate_series(time_bucket(INTERVAL 15 MINUTE, start_ts),
                                              end_ts - INTERVAL 1 MICROSECOND, INTERVAL 15 MINUTE)) AS slot_ts FROM a)
SELECT studio_id, CAST(date_trunc('week', slot_ts) AS DATE) AS week_start, CAST(isodow(slot_ts) AS INTEGER) AS day_of_week,
       strftime(slot_ts, '%H:%M') AS slot, count(*) AS n
FROM s WHERE hour(slot_ts) >= 8 AND hour(slot_ts) < 18
GROUP BY ALL
"""


def runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return iv.runs_and_depth(active_intervals(spark, base_dir), "studio_id", "booking_id")


def overlap_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of overlapping active bookings per studio, numbered 1, 2, ... in start order."""
    return runs(spark, base_dir).select("studio_id", "booking_id", "run")


OVERLAP_GROUPS_SQL = f"""
WITH a AS ({ACTIVE_SQL}),
m AS (SELECT *, max(end_ts) OVER (PARTITION BY studio_id ORDER BY start_ts, end_ts, booking_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM a)
SELECT studio_id, booking_id,
  CAST(sum(CASE WHEN prev_end IS NULL OR prev_end <= start_ts THEN 1 ELSE 0 END)
       OVER (PARTITION BY studio_id ORDER BY start_ts, end_ts, booking_id) AS INTEGER) AS run
FROM m
"""


def peak_concurrency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run of overlapping bookings: its size, span and most bookings open at one instant."""
    return runs(spark, base_dir).groupBy("studio_id", "run").agg(
        F.count(F.lit(1)).alias("n_intervals"), F.min("start_ts").alias("run_start"),
        F.max("end_ts").alias("run_end"), F.max("depth").cast("int").alias("peak"),
    )


PEAK_CONCURRENCY_SQL = f"""
WITH g AS ({OVERLAP_GROUPS_SQL}),
a AS ({ACTIVE_SQL}),
ga AS (SELECT g.studio_id, g.run, a.booking_id, a.start_ts, a.end_ts FROM g JOIN a USING (booking_id)),
d AS (SELECT x.studio_id, x.run, x.booking_id, count(*) AS depth FROM ga x JOIN ga y
      ON x.studio_id = y.studio_id AND x.run = y.run AND y.start_ts <= x.start_ts AND x.start_ts < y.end_ts
      GROUP BY ALL)
SELECT ga.studio_id, ga.run, count(*) AS n_intervals, min(start_ts) AS run_start, max(end_ts) AS run_end,
       CAST(max(depth) AS INTEGER) AS peak
FROM ga JOIN d USING (studio_id, run, booking_id) GROUP BY ga.studio_id, ga.run
"""
