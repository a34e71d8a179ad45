"""All pairs of members within groups, a large group's pairs spread over many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Pairs that a task makes, or so; groups are small beside their pairs, so tasks cannot be sized by what they read.
PAIRS_PER_TASK = 2_000_000


def pairs_within(rows: DataFrame, group: list[str], member: str, cell: int = 512) -> DataFrame:
    """Each pair of different members of a group: the struct columns a and b, a with the smaller ``member``.

    ``rows`` holds each member once per group, with any further columns. Groups of over
    ``cell`` members are dealt into parts of about that size, and each two parts meet in a
    join key of their own, so that no key has more than ``cell`` squared pairs or so.
    """
    pairs = rows.groupBy(*group).count().agg(F.sum(F.col("count").cast("double") * F.col("count") / 2)).first()[0] or 0
    parts = rows.groupBy(*group).agg(F.ceil(F.count("*") / cell).cast("int").alias("_parts")).where("_parts > 1")
    dealt = rows.join(parts, group, "left").withColumn("_parts", F.coalesce("_parts", F.lit(1)))
    own = F.pmod(F.xxhash64(F.col(member)), F.col("_parts")).cast("int")
    dealt = dealt.select(*group, F.struct(*[c for c in rows.columns if c not in group]).alias("_member"), own.alias("_own"),
                         F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_other"))

    keys, n_tasks = [*group, "_low", "_high"], int(pairs // PAIRS_PER_TASK) + 1

    def side(name: str) -> DataFrame:
        return dealt.select(*group, F.least("_own", "_other").alias("_low"), F.greatest("_own", "_other").alias("_high"),
                            F.col("_member").alias(name), F.col("_own").alias(f"_{name}")).repartition(n_tasks, *keys)

    met: Column = (F.col(f"a.{member}") < F.col(f"b.{member}")) & ((F.col("_low") == F.col("_high")) | (F.col("_a") != F.col("_b")))
    return side("a").join(side("b"), keys).where(met).select(*group, "a", "b")
