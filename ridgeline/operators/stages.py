"""Reusing a stage's saved output: build it once, and read it back on later runs.

A stage is complete when its folder holds Spark's ``_SUCCESS`` marker (tables) or the
``_COMPLETE`` marker written after the last file of an ML model, so an interrupted write
is rebuilt, never read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _located(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    files, p = _located(spark, path)
    return files.exists(p)


def is_single_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is one file, in whichever store it lies."""
    files, p = _located(spark, path)
    return files.exists(p) and files.getFileStatus(p).isFile()


def input_key(spark: SparkSession, *paths: str) -> str:
    """A key that changes when a file below ``paths`` is added, removed or rewritten; no content is read."""
    files = spark.read.format("binaryFile").load(list(paths))
    row = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{row[0]}-{(row[1] or 0) % 2**64:016x}"


def materialize(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``, written from ``build()`` first unless a complete copy exists."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def materialize_model(spark: SparkSession, path: str, fit: Callable[[], object], loader):
    """The model saved at ``path``, fitted and saved first unless a complete copy exists."""
    if path_exists(spark, f"{path}/_COMPLETE"):
        return loader.load(path)
    model = fit()
    model.write().overwrite().save(path)
    files, marker = _located(spark, f"{path}/_COMPLETE")
    files.create(marker).close()
    return model
