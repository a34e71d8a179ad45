"""Where patterns match in whole texts, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def matches(docs: DataFrame, patterns: dict[str, str], context: int = 40) -> DataFrame:
    """Leftmost non-overlapping matches of each pattern in each text of ``docs`` (doc_id, text).

    Returns (row, doc_id, kind, order, start, end, value, before): ``row`` numbers the rows of
    ``docs``, ``order`` is the kind's place in ``patterns``, start and end count code points,
    and ``before`` holds up to ``context`` characters ahead of the match. A text without a
    match, or a null one, has one row with a null kind.
    """

    def found(order: int, kind: str, pattern: str) -> Column:
        hits = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        gaps = F.split("text", pattern, -1)
        parts = F.transform(F.arrays_zip(hits.alias("value"), F.slice(gaps, 1, F.size(hits)).alias("gap")), lambda x: F.struct(
            x["value"].alias("value"), F.length(x["gap"]).alias("ahead"), F.right(x["gap"], F.lit(context)).alias("before")))
        return F.when(F.col("text").rlike(pattern), F.struct(F.lit(kind).alias("kind"), F.lit(order).alias("order"), parts.alias("parts")))

    kinds = F.array_compact(F.array(*[found(i, k, p) for i, (k, p) in enumerate(patterns.items())]))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", kinds.alias("kinds"))
    rows = rows.select("row", "doc_id", F.explode_outer("kinds").alias("k"))
    rows = rows.select("row", "doc_id", "k.kind", "k.order", F.posexplode_outer("k.parts").alias("n", "p"))
    so_far = Window.partitionBy("row", "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    size = F.length("p.value")
    end = F.sum(F.col("p.ahead") + size).over(so_far)
    return rows.select("row", "doc_id", "kind", "order", (end - size).alias("start"), end.alias("end"),
                       F.col("p.value").alias("value"), F.col("p.before").alias("before"))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span in an array, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def number_of(kind: str) -> Column:
    """How many of the spans in the column ``spans`` are of one kind."""
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
