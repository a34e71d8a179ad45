"""Running streams to the end of their input, with checkpoints and idempotent batch output.

Streams here write through ``foreachBatch``: each micro-batch lands in its own folder
named by batch id and is written with overwrite, so a batch replayed after a restart
replaces its earlier attempt instead of adding rows twice. Readers union the batch
folders; jobs whose state only grows (counts, maxima, merging sessions) fold the
updates into the final table with one aggregation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:012d}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder; a replay overwrites the same folder."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def write_batch_partitioned(df: DataFrame, root: str, batch_id: int, *cols: str) -> None:
    """Like ``write_batch``, with the batch's folder partitioned by ``cols`` for pruned reads."""
    df.write.mode("overwrite").partitionBy(*cols).parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All batch folders below ``root`` as one table with the given schema (without the batch column)."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType(), True)])
    try:
        return spark.read.schema(full).parquet(root).select(*schema.fieldNames())
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def run_to_end(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None],
               output_mode: str = "append", name: str | None = None) -> None:
    """Process everything the source holds now, then stop; restarts resume from ``checkpoint``."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.foreachBatch(on_batch).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large keyed state (deduplication keys) in RocksDB on local disk, unless a provider is set."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        try:
            spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        except Exception:
            pass


def run_file_sink(stream: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None) -> None:
    """Append a stream to a Parquet folder with Spark's exactly-once file sink, up to the end of its input."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option(
        "path", path
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
