"""Token shards in training order: a keyed permutation gives every sequence its place.

A Feistel network with cycle-walking permutes the sequence numbers without a sort key or a
table. Each shard holds a range of places as records of one fixed size, so a reader finds
place n at ``n * stride`` and can resume anywhere.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.hashing import mix
from ridgeline.llm.packing import _bases
from ridgeline.llm.tables import bound_batches, documents, saved
from ridgeline.llm.tokens import default_tokenizer, token_ids
from ridgeline.session import shared_root


def permute(numbers: np.ndarray, n: int, key: int, rounds: int = 6) -> np.ndarray:
    """Where a permutation of 0..n-1, chosen by ``key``, sends ``numbers``."""
    half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mix(np.arange(rounds, dtype=np.uint64) + np.uint64(key % 2**64))
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> shift, out[todo] & mask
        for k in keys:
            left, right = right, left ^ mix(right + k) & mask
        out[todo] = left << shift | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def token_sequences(docs: DataFrame, tokenizer: str, length: int, end: int) -> DataFrame:
    """(part, number, n_tokens, ids): documents joined end to end and cut every ``length`` tokens.

    Each partition's last sequence is filled up with ``end``. Ids are 16-bit where they fit.
    """
    bound_batches(docs.sparkSession)

    def cut(batches):
        part, number, held = TaskContext.get().partitionId(), 0, None
        for batch in batches:
            ids = [token_ids(t.as_py(), tokenizer, end) for t in batch.column(0)]
            held = np.concatenate(ids if held is None else [held, *ids]) if ids else held
            n = 0 if held is None else len(held) // length
            if n:
                yield rows(part, number, [length] * n, held[: n * length].reshape(n, length))
                held, number = held[n * length :], number + n
        if held is not None and len(held):
            yield rows(part, number, [len(held)], np.append(held, np.full(length - len(held), end, held.dtype))[None])

    def rows(part, number, sizes, ids):
        n = len(sizes)
        return pa.RecordBatch.from_arrays(
            [pa.array([part] * n, pa.int64()), pa.array(range(number, number + n), pa.int64()), pa.array(sizes, pa.int64()),
             pa.array([x.tobytes() for x in ids], pa.binary())], names=["part", "number", "n_tokens", "ids"])

    return docs.select("text").mapInArrow(cut, "part long, number long, n_tokens long, ids binary")


def write_training_order(docs: DataFrame, path: str, tokenizer: str, length: int = 1024, end: int = 0, key: int = 1,
                         shard_sequences: int = 1 << 14) -> DataFrame:
    """Write the token sequences of ``docs`` in permuted order below ``path``.

    Shard k is the folder ``shard=k``, with the places from ``k * shard_sequences`` on in one
    file. A record is the ids of one sequence and a line feed. Returns (slot, shard,
    position, n_tokens, crc32) for every sequence. An empty table writes nothing.
    """
    sequences = saved(token_sequences(docs, tokenizer, length, end), "sequences")
    bases, total = _bases(sequences.withColumn("one", F.lit(1)), "one")

    def place(batches):
        for b in batches:
            part, number = (b.column(c).to_numpy(zero_copy_only=False) for c in ("part", "number"))
            at = np.array([bases[p] for p in part.tolist()], np.int64) + number
            yield pa.RecordBatch.from_arrays([pa.array(permute(at, total, key)), b.column("n_tokens"), b.column("ids")],
                                             names=["slot", "n_tokens", "ids"])

    def bundle(batches):
        for b in place(batches):
            slots, ids = b.column("slot").to_numpy(), b.column("ids").to_pylist()
            order = np.argsort(slots)
            groups = np.split(order, np.flatnonzero(np.diff(slots[order] // shard_sequences)) + 1) if len(order) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(slots[g[0]]) // shard_sequences for g in groups], pa.int64()),
                 pa.array([slots[g].tolist() for g in groups], pa.list_(pa.int64())),
                 pa.array([zstandard.compress(b"".join(ids[i] for i in g)) for g in groups], pa.binary())],
                names=["shard", "slots", "ids"])

    def unbundle(batches):
        for b in batches:
            for r in b.to_pylist():
                data, n = zstandard.decompress(r["ids"]), len(r["slots"])
                size = len(data) // n
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["shard"]] * n, pa.int64()), pa.array(r["slots"], pa.int64()),
                     pa.array([data[i * size : (i + 1) * size] for i in range(n)], pa.binary())], names=["shard", "slot", "ids"])

    placed = sequences.mapInArrow(place, "slot long, n_tokens long, ids binary").withColumn(
        "shard", F.floor(F.col("slot") / shard_sequences))
    if total:
        shards = -(-total // shard_sequences)
        # sequences bound for one shard travel together, compressed
        (sequences.mapInArrow(bundle, "shard long, slots array<long>, ids binary").repartition(shards, "shard")
         .mapInArrow(unbundle, "shard long, slot long, ids binary").sortWithinPartitions("shard", "slot")
         .select("shard", F.col("ids").cast("string").alias("value")).write.partitionBy("shard").text(path))
    return placed.select("slot", "shard", (F.col("slot") % shard_sequences).alias("position"), "n_tokens",
                         F.crc32("ids").alias("crc32"))


def read_training_order(spark: SparkSession, path: str, length: int, width: int = 2, first_slot: int = 0,
                        shard_sequences: int = 1 << 14) -> DataFrame:
    """(slot, ids) from ``first_slot`` on, from the shards below ``path``; earlier shards are not opened."""
    stride = length * width + 1

    def split(batches):
        for batch in batches:
            for shard, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                view = data.as_buffer()
                skip = max(0, first_slot - shard * shard_sequences)
                for at in range(skip, view.size // stride, 1024):
                    to = min(at + 1024, view.size // stride)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.arange(at, to) + shard * shard_sequences),
                         pa.array([view[i * stride : (i + 1) * stride - 1].to_pybytes() for i in range(at, to)], pa.binary())],
                        names=["slot", "ids"])

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    shard = F.regexp_extract("path", r"shard=(\d+)", 1).cast("long").alias("shard")
    return files.select(shard, "content").where(F.col("shard") >= first_slot // shard_sequences).mapInArrow(
        split, "slot long, ids binary")


def documents_in_training_order(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as shards of 1024-token sequences, read back: slot and checksum of each sequence."""
    path = f"{shared_root(spark)}/training-order-{uuid.uuid4().hex[:12]}"
    written = write_training_order(documents(spark, base_dir), path, tokenizer or default_tokenizer())
    if written.isEmpty():
        return written.select("slot", "crc32")
    return read_training_order(spark, path, 1024).select("slot", F.crc32("ids").alias("crc32"))
