"""Reassembling base64 payloads sent in numbered chunks over a stream.

Chunks are (message_id, seq, n_chunks, chunk, ts). Per message, streaming state keeps
the distinct chunks seen so far; each batch re-emits the messages it changed (update
mode), and a message's latest row is the one holding the most chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE64_ALPHABET = "^[A-Za-z0-9+/=]+$"


def valid_chunk(chunk: Column) -> Column:
    return chunk.isNotNull() & chunk.rlike(BASE64_ALPHABET)


def gather(chunks: DataFrame) -> DataFrame:
    """message_id, n_chunks, parts (distinct (seq, chunk) pairs), n_parts; works on batch and stream input."""
    return chunks.groupBy("message_id").agg(
        F.max("n_chunks").alias("n_chunks"),
        F.collect_set(F.struct(F.col("seq").cast("int").alias("seq"), F.col("chunk").alias("chunk"))).alias("parts"),
    ).withColumn("n_parts", F.size("parts"))


def assemble(gathered: DataFrame) -> DataFrame:
    """message_id, complete, payload: decoded bytes when every seq 0..n_chunks-1 is present once and valid."""
    parts = F.array_sort(F.col("parts"))
    seqs = F.transform(parts, lambda p: p["seq"])
    complete = (
        F.col("n_chunks").isNotNull() & (F.size(parts) == F.col("n_chunks"))
        & (seqs == F.sequence(F.lit(0), F.greatest(F.col("n_chunks") - 1, F.lit(0)).cast("int")))
        & F.forall(parts, lambda p: valid_chunk(p["chunk"]))
        & (F.col("n_chunks") > 0)
    )
    joined = F.array_join(F.transform(parts, lambda p: p["chunk"]), "")
    return gathered.select(
        "message_id", complete.alias("complete"),
        F.when(complete, F.try_to_binary(joined, F.lit("base64"))).alias("payload"),
    ).select("message_id", (F.col("complete") & F.col("payload").isNotNull()).alias("complete"), "payload")
