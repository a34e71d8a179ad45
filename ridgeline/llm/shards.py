"""Dealing documents into shards of nearly equal bytes by sampled splitters.

Documents are ordered by a key made of their text's and their id's hashes, so equal texts lie
side by side but can still be told apart. Keys drawn with a chance in proportion to the
documents' sizes give the boundaries of small ranges, and ranges that turn out overfull are
subdivided. Exact totals of the ranges then place every document on the line of all bytes,
which is cut into equal shards.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.llm.tables import documents, saved

#: Keys drawn for each range, and ranges for each shard at least.
_DRAWS, _RANGES = 8, 32
_RANGE_BYTES = 512 << 20
_ORDER = ["key", "doc_id", "text_crc32", "size"]


def _keyed(docs: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    text = F.coalesce("text", F.lit("")).cast("binary")
    key = F.pmod(F.xxhash64(text), F.lit(1 << 32)) * F.lit(1 << 21) + F.pmod(F.xxhash64("doc_id"), F.lit(1 << 21))
    columns = ["doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), key.cast("double").alias("key")]
    return docs.select(*columns, *([F.struct(*keep).alias("kept")] if keep else []))


def _in_ranges(rows: DataFrame, bounds: np.ndarray) -> DataFrame:
    splits = [float("-inf"), *map(float, bounds), float("inf")]
    if len(splits) < 3:
        return rows.withColumn("range", F.lit(0))
    return Bucketizer(splits=splits, inputCol="key", outputCol="range").transform(rows).withColumn("range", F.col("range").cast("int"))


def _drawn(rows: DataFrame, every: float) -> np.ndarray:
    """Sorted keys, one for ``every`` bytes of ``rows`` on average; larger documents are likelier."""
    luck = F.pmod(F.xxhash64("key", "doc_id", "size"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return np.sort(rows.where(luck < F.col("size") / F.lit(every)).select("key").toPandas()["key"].to_numpy(float))


def splitters(rows: DataFrame, target: float) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Boundaries of ranges of about ``target`` bytes of ``rows`` (key, doc_id, size), and (range, bytes) of each.

    A range of more than twice the target, its largest document apart, is subdivided.
    """
    every = target / _DRAWS
    bounds = np.unique(_drawn(rows, every)[::_DRAWS])
    while True:
        dealt = _in_ranges(rows, bounds)
        totals = dealt.groupBy("range").agg(
            F.sum("size").alias("bytes"), F.max("size").alias("largest"), (F.min("key") < F.max("key")).alias("mixed")).collect()
        full = [r["range"] for r in totals if r["mixed"] and r["bytes"] - r["largest"] > 2 * target]
        if not full:
            return bounds, sorted((r["range"], r["bytes"]) for r in totals)
        bounds = np.union1d(bounds, _drawn(dealt.where(F.col("range").isin(full)), every))
        every /= 4


def balanced_shards(docs: DataFrame, shards: int = 8, keep: tuple[str, ...] = ()) -> DataFrame:
    """Deal ``docs`` (doc_id, text) into ``shards`` of nearly equal bytes, numbered from 0.

    Returns doc_id, size (the text's UTF-8 bytes and one more), text_crc32, shard and slot (the
    place in the shard, from 0 without gaps), and the columns to ``keep``. A shard's bytes
    differ from the mean by one document's at most, however many rows have the same text. A
    null text counts as empty; rows that repeat a doc_id or have none are dealt like others.
    The splitters' keys come to Spark's driver: eight numbers for each range, which holds
    512 MB of text or, in small tables, a thirty-second of a shard.
    """
    spark = docs.sparkSession
    slim = saved(_keyed(docs, ()), "shard-keys")
    total = slim.agg(F.sum("size")).first()[0] or 1
    bounds, totals = splitters(slim, min(_RANGE_BYTES, max(total / (shards * _RANGES), 1.0)))
    sizes = np.array([b for _, b in totals], np.int64)
    starts = spark.createDataFrame([(r, int(b)) for (r, _), b in zip(totals, np.cumsum(sizes) - sizes)], "range int, start long")

    def placed(rows: DataFrame) -> DataFrame:
        order = Window.partitionBy("range").orderBy(*_ORDER)
        rows = _in_ranges(rows, bounds).withColumns({"row": F.row_number().over(order), "upto": F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))})
        middle = 2 * (F.col("start") + F.col("upto")) - F.col("size")
        return rows.join(starts, "range").withColumn("shard", F.floor(middle * F.lit(shards) / F.lit(2 * total)).cast("int"))

    cuts = placed(slim).groupBy("range", "shard").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    earlier = F.sum("rows").over(Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)) - F.col("rows")
    cuts = cuts.select("range", "shard", (earlier - F.col("first")).alias("shift"))
    rows = placed(_keyed(docs, keep) if keep else slim).join(cuts, ["range", "shard"])
    return rows.select("doc_id", "size", "text_crc32", "shard", (F.col("row") + F.col("shift")).alias("slot"), *[F.col("kept")[c].alias(c) for c in keep])


def write_shards(docs: DataFrame, path: str, shards: int = 8) -> DataFrame:
    """Write the texts of ``docs`` as one folder per shard, each file in order of slots, and read them back."""
    rows = balanced_shards(docs, shards, keep=("text",))
    rows.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.parquet(path)


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard and slot of every document in eight shards of nearly equal bytes."""
    rows = balanced_shards(documents(spark, base_dir), 8)
    return rows.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
