"""Sparse matrices as coordinate rows (i, j, value).

A sum is one shuffle on (i, j) over both inputs together, tagged by side, with a
map-side partial sum: the MapReduce plan of matrix addition, with no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matrix_add(a: DataFrame, b: DataFrame, how: str = "inner") -> DataFrame:
    """Cell-wise sum of two coordinate matrices; repeated coordinates within a side add up.

    ``how='inner'`` keeps cells present in both; ``how='full'`` keeps cells of either,
    a missing side counting as zero.
    """
    if how not in ("inner", "full"):
        raise ValueError(f"how must be 'inner' or 'full', not {how!r}")
    tagged = a.select("i", "j", F.col("value").cast("double").alias("value"), F.lit(True).alias("in_a")).unionByName(
        b.select("i", "j", F.col("value").cast("double").alias("value"), F.lit(False).alias("in_a"))
    )
    cells = tagged.groupBy("i", "j").agg(
        F.sum("value").alias("value"),
        F.max("in_a").alias("has_a"),
        F.min("in_a").alias("only_a"),
    )
    if how == "inner":
        # present in both: some row came from a and some from b
        cells = cells.where(F.col("has_a") & ~F.col("only_a"))
    return cells.select("i", "j", "value")
