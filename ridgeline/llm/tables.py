"""Lineage cuts and batch limits shared by the corpus operators."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.session import shared_root


#: Bits of the map by which documents are told apart before a join.
_MARKS = 1 << 24
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    Later steps read the files, whichever executors are lost meanwhile.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.option("compression", "zstd").parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of ``tables``, which ``saved`` returned and nothing reads any more."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def columns_of(df: DataFrame) -> list[Column]:
    """All columns of ``df``, whatever signs their names hold."""
    return [F.col("`" + c.replace("`", "``") + "`") for c in df.columns]


def split_by_id(docs: DataFrame, ids: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """``docs`` that may have one of ``ids`` in ``column``, and those that surely have none, without shuffling any.

    A bit map of 2 MB, whatever the number of ids, goes to every task. Where it is crowded,
    more documents count as possible ones; callers look these up exactly.
    """
    def place(of: Column) -> tuple[Column, Column]:
        at = F.pmod(F.xxhash64(of), F.lit(_MARKS))
        return F.shiftright(at, 6), F.call_function("shiftleft", F.lit(1).cast("long"), at.bitwiseAND(F.lit(63).cast("long")).cast("int"))

    word, bit = place(F.col(column))
    marks = ids.select(word.alias("word of marks"), bit.alias("mark")).groupBy("word of marks").agg(F.bit_or("mark").alias("all marks"))
    word, bit = place(docs[column])
    marked = docs.join(F.broadcast(marks), word == marks["word of marks"], "left")
    hit = F.coalesce(marks["all marks"].bitwiseAND(bit) != 0, F.lit(False))
    return marked.where(hit).select(columns_of(docs)), marked.where(~hit).select(columns_of(docs))


def without_ids(docs: DataFrame, ids: DataFrame, column: str = "doc_id") -> DataFrame:
    """``docs`` without those whose ``column`` is among ``ids``; only documents that may be are shuffled."""
    ids = saved(ids.select(column).distinct(), "left-out")
    maybe, others = split_by_id(docs, ids, column)
    return others.union(maybe.join(ids, column, "left_anti").select(columns_of(docs)))


def bound_batches(spark: SparkSession, size: str = "8m") -> None:
    """Limit Arrow batches by bytes as well as rows, so that long texts fit in memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")
