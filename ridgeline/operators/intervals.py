"""Half-open interval jobs: cleaning, pairwise conflicts, calendar slots, runs and peaks.

Ordered scans over a key (runs of overlapping intervals, concurrency) are computed
as prefix sums in two levels: a running sum inside each (key, chunk) and, per chunk,
the total of all earlier chunks of the key. No task ever holds a whole key, so a
key holding a large share of the rows does not pile onto one executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def clean_intervals(df: DataFrame, start: str = "start_ts", end: str = "end_ts",
                    default_length: str = "INTERVAL 1 DAY") -> tuple[DataFrame, DataFrame]:
    """Fill a missing end with start plus ``default_length``; reject null starts and empty intervals.

    Returns (kept, rejected); kept rows gain ``filled_end``, rejected rows a ``reason``.
    """
    filled = df.withColumn("filled_end", F.col(end).isNull() & F.col(start).isNotNull()).withColumn(
        end, F.coalesce(F.col(end), F.col(start) + F.expr(default_length))
    )
    reason = (
        F.when(F.col(start).isNull(), F.lit("null start"))
        .when(F.col(end) <= F.col(start), F.lit("end not after start"))
    )
    tagged = filled.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


#: Intervals up to 2^30 microseconds, 18 minutes, share the lowest level.
_LOWEST_LEVEL = 30


def overlapping_pairs(iv: DataFrame, key: str, id_col: str, start: str = "start_ts", end: str = "end_ts") -> DataFrame:
    """Pairs (a, b), a.id < b.id, of intervals of the same key that overlap.

    Time is cut into bins of 2^level microseconds, and an interval belongs to the level of its
    length, where it meets at most three bins. It looks for partners there and at each longer
    level in use, so an interval without a foreseeable end makes a few dozen rows at most. A
    pair is kept only in the bin holding the later of its two starts, so it appears once
    without a deduplicating shuffle. Touching intervals do not overlap.
    """
    first, last = F.unix_micros(start), F.unix_micros(end) - 1
    level = F.greatest(F.lit(_LOWEST_LEVEL), F.ceil(F.log2((last - first + 1).cast("double")))).cast("int")

    def bin_of(at: Column, of: str) -> Column:
        return F.call_function("shiftright", at, F.col(of))

    rows = iv.where(F.col(start) < F.col(end)).select(key, id_col, start, end, level.alias("_own"))
    # one row with at most a few dozen levels
    used = rows.agg(F.collect_set("_own").alias("_used"))

    def placed(side: str, df: DataFrame) -> DataFrame:
        df = df.withColumn("_bin", F.explode(F.sequence(bin_of(first, "_level"), bin_of(last, "_level"))))
        return df.select(*[F.col(c).alias(f"{side}{c}") for c in (key, id_col, start, end, "_own", "_level", "_bin")])

    longer = placed("l_", rows.withColumn("_level", F.col("_own")))
    other = placed("s_", rows.crossJoin(F.broadcast(used)).withColumn(
        "_level", F.explode(F.filter("_used", lambda x: x >= F.col("_own")))).drop("_used"))
    l, s = (lambda c: F.col(f"l_{c}")), (lambda c: F.col(f"s_{c}"))
    ordered = l(id_col) < s(id_col)
    met = longer.join(
        other,
        (l(key) == s(key)) & (l("_level") == s("_level")) & (l("_bin") == s("_bin"))
        & (l(start) < s(end)) & (s(start) < l(end))
        & (ordered | ((l(id_col) > s(id_col)) & (s("_own") < l("_own")))),
    ).where(l("_bin") == F.call_function("shiftright", F.unix_micros(F.greatest(l(start), s(start))), l("_level")))
    columns = (key, id_col, start, end)
    return met.select(*[F.when(ordered, l(c)).otherwise(s(c)).alias(f"a_{c}") for c in columns],
                      *[F.when(ordered, s(c)).otherwise(l(c)).alias(f"b_{c}") for c in columns])


def conflict_kind(a_start: Column, a_end: Column, b_start: Column, b_end: Column) -> Column:
    """'inside' when one interval holds the other, else 'over_start' when b starts first, else 'over_end'."""
    inside = ((a_start <= b_start) & (b_end <= a_end)) | ((b_start <= a_start) & (a_end <= b_end))
    return F.when(inside, "inside").when(b_start < a_start, "over_start").otherwise("over_end")


def slot_counts(iv: DataFrame, key: str, start: str = "start_ts", end: str = "end_ts", slot_minutes: int = 15,
                first_hour: int = 8, last_hour: int = 18) -> DataFrame:
    """Intervals overlapping each calendar slot of the day between the given hours.

    Columns: key, week_start (Monday), day_of_week (1 Monday to 7 Sunday), slot ('HH:MM'), n.
    """
    step = slot_minutes * 60
    lo = F.floor(F.unix_seconds(F.col(start)) / step) * step
    hi = F.unix_micros(F.col(end)) - 1
    slots = iv.select(
        key, F.explode(F.sequence(lo, F.floor(hi / 1_000_000 / step) * step, F.lit(step))).alias("s")
    ).select(key, F.timestamp_seconds("s").alias("slot_ts"))
    minute_of_day = F.hour("slot_ts") * 60 + F.minute("slot_ts")
    slots = slots.where((minute_of_day >= first_hour * 60) & (minute_of_day < last_hour * 60))
    return (
        slots.groupBy(
            key,
            F.to_date(F.date_trunc("week", "slot_ts")).alias("week_start"),
            ((F.dayofweek("slot_ts") + 5) % 7 + 1).cast("int").alias("day_of_week"),
            F.date_format("slot_ts", "HH:mm").alias("slot"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )


def prefix_sum(df: DataFrame, key: str, chunk: str, order: list[str], value: str, out: str) -> DataFrame:
    """Running sum of ``value`` per ``key`` in ``order``, computed chunk by chunk.

    ``chunk`` must be non-decreasing in ``order`` within a key. Inside a chunk a window
    gives the local running sum; a small table of chunk totals gives each chunk the sum
    of all earlier chunks of its key.
    """
    local = df.withColumn(
        "_local", F.sum(value).over(Window.partitionBy(key, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    )
    totals = df.groupBy(key, chunk).agg(F.sum(value).alias("_tot"))
    offsets = totals.withColumn(
        "_off",
        F.coalesce(F.sum("_tot").over(Window.partitionBy(key).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_tot")
    return local.join(offsets, [key, chunk]).withColumn(out, F.col("_off") + F.col("_local")).drop("_off", "_local")


def latest_known(df: DataFrame, key: str, chunk: str, order: list[str], values: list[str]) -> DataFrame:
    """``df`` with each null in ``values`` replaced by the key's latest value before it in ``order``.

    ``chunk`` must be non-decreasing in ``order`` within a key. A window looks back inside a
    chunk; a small table of each chunk's last values tells what was known before it.
    """
    back = Window.partitionBy(key, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    ends = df.groupBy(key, chunk).agg(*[F.max_by(v, F.when(F.col(v).isNotNull(), F.struct(*order))).alias(v) for v in values])
    earlier = Window.partitionBy(key).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    before = ends.select(key, chunk, *[F.last(v, ignorenulls=True).over(earlier).alias(f"_{v}") for v in values])
    local = df.withColumns({v: F.last(v, ignorenulls=True).over(back) for v in values})
    return local.join(before, [key, chunk], "left").withColumns({v: F.coalesce(v, f"_{v}") for v in values}).drop(*[f"_{v}" for v in values])


def runs_and_depth(iv: DataFrame, key: str, id_col: str, start: str = "start_ts", end: str = "end_ts",
                   chunk_seconds: int = 86400) -> DataFrame:
    """Run number and depth of each interval, per key, over endpoints sorted by time.

    Starts are ordered by (start, end, id); at equal times ends come before starts, so
    touching intervals neither share a run nor overlap. An interval opens a new run when
    no earlier interval is still open at its start. Columns: key, id, run, depth (intervals
    open just after its start, itself included), start, end.
    """
    starts = iv.select(key, id_col, F.col(start).alias("_t"), F.lit(1).alias("_kind"), F.col(end).alias("_e"),
                       F.lit(1).alias("_d"), F.col(start).alias(start), F.col(end).alias(end))
    ends = iv.select(key, F.col(id_col), F.col(end).alias("_t"), F.lit(0).alias("_kind"), F.col(end).alias("_e"),
                     F.lit(-1).alias("_d"), F.col(start).alias(start), F.col(end).alias(end))
    ev = starts.unionByName(ends).withColumn("_c", F.floor(F.unix_seconds("_t") / chunk_seconds))
    order = ["_t", "_kind", "_e", id_col]
    ev = prefix_sum(ev, key, "_c", order, "_d", "_open")
    st = ev.where("_kind = 1").withColumn("_new", F.when(F.col("_open") == 1, 1).otherwise(0))
    st = prefix_sum(st, key, "_c", order, "_new", "_run")
    return st.select(key, id_col, F.col("_run").cast("int").alias("run"), F.col("_open").cast("int").alias("depth"), start, end)
