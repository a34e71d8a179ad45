"""Numbering the rows of groups in order, however large a group is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.llm.tables import saved


def ranked(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``df`` with ``pos``, the row's place in its group from 0, and ``n``, the group's rows.

    The rows are dealt out in ranges of (group, order), so a large group spreads over many
    tasks. Each range counts its rows per group, and running totals of these counts give
    every range its first place. ``group`` must not be null.
    """
    sorted_ = df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    rows = saved(sorted_.withColumn("at", F.monotonically_increasing_id()), "ranked").withColumn("part", F.shiftright("at", 33))
    parts = rows.groupBy(group, "part").agg(F.count("*").alias("rows"), F.min("at").alias("first"))
    whole = Window.partitionBy(group)
    before = F.sum("rows").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("rows")
    offsets = parts.select(group, "part", (F.col("first") - before).alias("shift"), F.sum("rows").over(whole).alias("n"))
    return rows.join(offsets, [group, "part"]).withColumn("pos", F.col("at") - F.col("shift")).drop("at", "part", "shift")


def sized_text(value: Column) -> Column:
    """A value as text that tells where it ends: '-' if null, else its UTF-8 bytes, ':' and itself."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
