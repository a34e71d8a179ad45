"""Activity sessions over the event stream: a session ends after five idle minutes.

The stream lands each batch of events in its own folder, however late they arrive. Sessions
are built from all events landed so far, so that a late event extends or joins the sessions
it belongs to and the result equals that of the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import intervals as iv
from ..session import run_folder
from ..sources.tables import read_stream, read_table
from ..streaming import runner

GAP_SECONDS = 300


def utc_events(events: DataFrame) -> DataFrame:
    """Events with ts read as UTC (the session time zone is UTC)."""
    return events.withColumn("ts", F.col("ts").cast("timestamp"))


def clean_events(events: DataFrame) -> DataFrame:
    """Events with a user and a time, ts read as UTC."""
    return utc_events(events).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())


def sessions_of(events: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Batch sessions: each event is the interval [ts, ts + gap); runs of overlapping intervals are sessions.

    Runs come from the chunked prefix sums of the interval operators, so a user with a
    large share of all events is spread over many tasks.
    """
    e = clean_events(events).dropDuplicates().select(
        "user_id", "ts", F.monotonically_increasing_id().alias("_id")
    ).select("user_id", "_id", F.col("ts").alias("start_ts"),
             (F.col("ts") + F.make_interval(secs=F.lit(gap_seconds))).alias("end_ts"))
    runs = iv.runs_and_depth(e, "user_id", "_id")
    return runs.groupBy("user_id", "run").agg(
        F.min("start_ts").alias("session_start"), F.max("start_ts").alias("session_end"),
        F.count(F.lit(1)).alias("n_events"),
    ).select("user_id", "session_start", "session_end", "n_events")


def sessionize_events(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Sessions of each user's events read as a stream, with a checkpoint for restarts.

    A run over an earlier ``out_dir`` reads only new files and rebuilds the sessions.
    """
    out = run_folder(spark, "sessionize_events", out_dir)
    stream = clean_events(read_stream(spark, base_dir, "events", max_files_per_trigger))
    runner.run_to_end(stream, f"{out}/_checkpoint", lambda df, bid: runner.write_batch(df, f"{out}/events", bid))
    landed = runner.read_batches(spark, f"{out}/events", stream.schema)
    sessions_of(landed).write.mode("overwrite").parquet(f"{out}/sessions")
    return spark.read.parquet(f"{out}/sessions")


def sessionize_events_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The batch twin of the stream job, over the whole events table."""
    return sessions_of(read_table(spark, base_dir, "events"))


SESSIONIZE_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT user_id, ts, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) < INTERVAL 300 SECOND
                               THEN 0 ELSE 1 END AS brk FROM e),
s AS (SELECT user_id, ts, sum(brk) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_events FROM s GROUP BY user_id, sid
"""
