"""Packing documents into fixed-length token sequences along a space-filling curve.

Hashed token vectors are projected to three dimensions and placed on a Hilbert curve, so
that similar documents lie near each other. Whole sequences are cut off each document; what
is left of it is joined with its neighbours on the curve.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.tables import bound_batches, documents, saved
from ridgeline.llm.tokens import default_tokenizer, token_ids

_DIRECTIONS = np.random.default_rng(5).normal(size=(1 << 14, 3))
_PIECE = "doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def hilbert_keys(points: np.ndarray, bits: int = 16) -> np.ndarray:
    """Position on the Hilbert curve of each row of whole numbers below 2**bits."""
    x = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    for b in range(bits - 1, 0, -1):
        low = (1 << b) - 1
        for i in range(len(x)):
            one = (x[i] >> b) & 1 == 1
            swap = np.where(one, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(one, x[0] ^ low, x[0] ^ swap)
            if i:
                x[i] = x[i] ^ swap
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        turn = np.where((x[-1] >> b) & 1 == 1, turn ^ ((1 << b) - 1), turn)
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for v in x:
            key = key << 1 | (v ^ turn) >> b & 1
    return key


def curve_keys(texts: list[np.ndarray]) -> np.ndarray:
    """Where documents with these token ids lie on the curve."""
    at = np.zeros((len(texts), 3))
    for i, ids in enumerate(texts):
        slots = np.flatnonzero(np.bincount(ids % len(_DIRECTIONS)))
        at[i] = _DIRECTIONS[slots].sum(axis=0) / np.sqrt(len(slots))
    return hilbert_keys(np.clip((at + 4) * 8192, 0, 65535).astype(np.int64))


def _bases(df: DataFrame, column: str) -> tuple[dict[int, int], int]:
    """For each partition number in ``df``, the sum of ``column`` over those before it; and the total."""
    sums = {r.part: r.n for r in df.groupBy("part").agg(F.sum(column).alias("n")).collect()}
    ends = [0, *accumulate(sums[p] for p in sorted(sums))]
    return dict(zip(sorted(sums), ends)), ends[-1]


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 1024, end: int = 0) -> DataFrame:
    """Pieces of documents (doc_id, text) that fill sequences of ``length`` tokens.

    Each text is followed by the id ``end``; a null text is empty. Returns for each piece
    doc_id, start (tokens of the document before it), length, ids (32-bit little-endian),
    doc_tokens, sequence_id and offset in the sequence. All sequences but the last are full.
    Rows that repeat a doc_id are packed each on their own.
    """
    bound_batches(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def tokenise(batches):
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            rows, texts = [], [token_ids(text.as_py(), tokenizer, end) for text in batch.column(1)]
            for doc, key, ids in zip(batch.column(0).to_pylist(), curve_keys(texts).tolist(), texts):
                whole = len(ids) // length
                rows.append((doc, key, len(ids), part, before, whole, ids[: whole * length].astype("<u4").tobytes(),
                             ids[whole * length :].astype("<u4").tobytes()))
                before += whole
            yield pa.RecordBatch.from_pylist([dict(zip(tokenised, r)) for r in rows], schema=pa.schema(
                [pa.field("doc_id", batch.schema.field(0).type), *[pa.field(c, pa.int64()) for c in tokenised[1:6]],
                 pa.field("whole", pa.binary()), pa.field("rest", pa.binary())]))

    tokenised = ["doc_id", "key", "doc_tokens", "part", "before", "n_whole", "whole", "rest"]
    texts = saved(docs.select("doc_id", "text").mapInArrow(
        tokenise, f"doc_id {kind}, key long, doc_tokens long, part long, before long, n_whole long, whole binary, rest binary"),
        "tokenised")

    def place(batches):
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            sizes = np.array([len(x) // 4 for x in batch.column("rest").to_pylist()], np.int64)
            starts = before + np.cumsum(sizes) - sizes
            before += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sizes), pa.array(starts), pa.array(np.full(len(sizes), part))],
                names=[*batch.schema.names, "size", "at", "part"])

    rests = texts.where("length(rest) > 0").select("doc_id", "key", "doc_tokens", "rest")
    placed = saved(rests.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id").mapInArrow(
        place, f"doc_id {kind}, key long, doc_tokens long, rest binary, size long, at long, part long"), "placed")
    rest_bases, rest_total = _bases(placed, "size")
    whole_bases, _ = _bases(texts, "n_whole")
    n_shared = -(-rest_total // length)

    def pieces(column, locate):
        def cut(batches):
            for batch in batches:
                out = []
                for r in batch.to_pylist():
                    ids, at = r[column], locate(r)
                    first, done = r["doc_tokens"] - len(ids) // 4 if column == "rest" else 0, 0
                    while done < len(ids) // 4:
                        n = min(length - at % length, len(ids) // 4 - done)
                        out.append((r["doc_id"], first + done, n, ids[4 * done : 4 * (done + n)], r["doc_tokens"], at // length, at % length))
                        done, at = done + n, at + n
                names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
                types = [batch.schema.field("doc_id").type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3]
                yield pa.RecordBatch.from_pylist([dict(zip(names, x)) for x in out], schema=pa.schema(list(zip(names, types))))
        return cut

    schema = _PIECE.format(kind=kind)
    shared = placed.select("doc_id", "doc_tokens", "rest", "at", "part").mapInArrow(
        pieces("rest", lambda r: rest_bases[r["part"]] + r["at"]), schema)
    alone = texts.where("n_whole > 0").select("doc_id", "doc_tokens", "whole", "before", "part").mapInArrow(
        pieces("whole", lambda r: (n_shared + whole_bases[r["part"]] + r["before"]) * length), schema)
    return shared.union(alone)


def packed_documents(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens; a checksum stands for each piece's ids."""
    packed = pack_documents(documents(spark, base_dir), tokenizer or default_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
