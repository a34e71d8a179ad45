"""Removing long passages that occur more than once anywhere in a corpus.

Every window of the minimum length has an anchor: its smallest hashed substring. Equal
windows have equal anchors in the same place, so only the surroundings of equal anchors can
repeat. Surroundings that are equal as a whole are settled by counting. The others are
compared in small blocks with a Burrows-Wheeler transform: extending all intervals by the
symbol before them, breadth first, yields common prefixes by increasing length, and what is
left at the minimum length repeats.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.hashing import mix, prefix_hashes, span_hashes, text_slices
from ridgeline.llm.tables import bound_batches, documents, saved

_ANCHOR = 128
_CELL = 8
#: Texts are scanned in stretches below this length, whose positions fit beside the hashes.
_STRETCH = 1 << 23


def repeated_suffixes(text: np.ndarray, least: int) -> np.ndarray:
    """Positions of ``text`` from which ``least`` symbols also start elsewhere.

    The last symbol of ``text`` and one after each passage must be unique.
    """
    n = len(text)
    rank, step = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    while step < n and rank.max() < n - 1:
        rank = np.unique(rank * (n + 1) + np.append(rank[step:] + 1, np.zeros(step, np.int64)), return_inverse=True)[1].astype(np.int64)
        step *= 2
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    after = np.append(rank[1:], -1)[order]  # where the suffix without its first symbol stands
    starts = text[order]
    same = np.flatnonzero(starts[1:] == starts[:-1]) + 1
    fresh = np.setdiff1d(np.arange(n), same, assume_unique=True)
    low, high = after[same - 1], after[same]
    open_ = np.zeros(n, bool)
    open_[same] = True
    run = high == low + 1
    extended = np.full(n + 1, -1)
    extended[high[run]] = same[run]
    rest, low, high = same[~run], low[~run], high[~run]
    for _ in range(1, least):
        direct = extended[fresh]
        direct = direct[direct >= 0]
        hit = np.searchsorted(fresh, high, side="right") > np.searchsorted(fresh, low, side="right")
        fresh = np.sort(np.concatenate([direct, rest[hit]]))
        if not len(fresh):
            break
        open_[fresh] = False
        rest, low, high = rest[~hit], low[~hit], high[~hit]
    left = np.flatnonzero(open_)
    return np.unique(order[np.concatenate([left, left - 1])])


def anchors(buf: np.ndarray, least: int) -> np.ndarray:
    """Positions of the anchors of all windows of ``least`` bytes in one text."""
    found = []
    for at in range(0, max(1, len(buf) - least + 1), _STRETCH):
        part = buf[at : at + _STRETCH + least - 1]
        if len(part) < least:
            continue
        prefix, here = prefix_hashes(part), np.arange(len(part) - _ANCHOR + 1)
        low = span_hashes(prefix, here, here + _ANCHOR) >> np.uint64(24) << np.uint64(24) | here.astype(np.uint64)
        width, span = 1, least - _ANCHOR + 1
        while 2 * width <= span:
            low, width = np.minimum(low[:-width], low[width:]), 2 * width
        if width < span:
            low = np.minimum(low[: len(low) - (span - width)], low[span - width :])
        found.append(np.unique(low & np.uint64((1 << 24) - 1)).astype(np.int64) + at)
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)


def _surroundings(docs: DataFrame, least: int) -> DataFrame:
    """(doc_id, key, pos, ahead, behind, anchor, around) for every anchor of ``docs``."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for rows, buf, offsets in text_slices(batches):
            out = []
            for d, (a, b) in enumerate(zip(offsets, offsets[1:])):
                text = buf[a:b]
                pos = anchors(text, least)
                if len(pos):
                    low, high, prefix = np.maximum(pos - least + _ANCHOR, 0), np.minimum(pos + least, b - a), prefix_hashes(text)
                    around = mix(span_hashes(prefix, low, high) + ((pos - low).astype(np.uint64) << np.uint64(20)) + (high - pos).astype(np.uint64))
                    out.append((np.full(len(pos), d), pos, pos - low, high - pos, span_hashes(prefix, pos, pos + _ANCHOR).view(np.int64), around.view(np.int64)))
            if out:
                d, *columns = map(np.concatenate, zip(*out))
                yield pa.RecordBatch.from_arrays([rows.column(0).take(pa.array(d)), rows.column(1).take(pa.array(d)), *map(pa.array, columns)], names=names)

    names = ["doc_id", "key", "pos", "ahead", "behind", "anchor", "around"]
    return docs.select("doc_id", "key", "text").mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in names[1:]))


def compare_block(groups: np.ndarray, texts: list[bytes], ahead: np.ndarray, least: int) -> list[np.ndarray]:
    """For each passage, the starts (from its anchor) of windows that another of its group has too."""
    size = np.array([len(t) for t in texts])
    base = np.cumsum(size) - size
    buf = np.frombuffer(b"".join(texts), np.uint8)
    prefix = prefix_hashes(buf)
    first, stop = -(ahead // _CELL), (size - ahead) // _CELL
    n = stop - first + 1  # cells on the anchor's grid, and an end mark
    who = np.repeat(np.arange(len(texts)), n)
    cell = np.arange(len(who)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)
    at = base[who] + ahead[who] + cell * _CELL
    end = cell == stop[who]
    symbols = span_hashes(prefix, np.minimum(at, len(buf)), np.where(end, np.minimum(at, len(buf)), at + _CELL))
    symbols = mix(symbols ^ mix(groups[who].astype(np.uint64) * np.uint64(4096) + (cell + 2048).astype(np.uint64)))
    symbols = np.unique(symbols, return_inverse=True)[1]
    symbols[end] = len(symbols) + np.arange(end.sum())
    found = repeated_suffixes(symbols, least // _CELL - 1)
    who, start = np.repeat(who[found], _CELL), (cell[found][:, None] * _CELL - np.arange(_CELL)).ravel()
    inside = (start >= -ahead[who]) & (start + least <= (size - ahead)[who])
    who, start = who[inside], start[inside]
    at = base[who] + ahead[who] + start
    windows = span_hashes(prefix, at, at + least) ^ mix(groups[who].astype(np.uint64) * np.uint64(4096) + (start + 2048).astype(np.uint64))
    _, index, count = np.unique(windows, return_inverse=True, return_counts=True)
    both = count[index] > 1
    who, start = who[both], start[both]
    order = np.lexsort((start, who))
    return np.split(start[order], np.searchsorted(who[order], np.arange(1, len(texts))))


def repeated_spans(docs: DataFrame, least: int = 400, group_limit: int = 20_000) -> DataFrame:
    """Byte spans of ``docs`` (doc_id, key, text) covered by ``least`` bytes that also start elsewhere.

    Returns (doc_id, key, spans), spans being (start, end) pairs that may overlap. An anchor with
    more than ``group_limit`` different surroundings is not gathered in one task; hashes of its
    windows are counted instead.
    """
    bound_batches(docs.sparkSession)
    found = saved(_surroundings(docs, least), "anchors")
    place = F.struct("doc_id", "key", "pos", "ahead", "behind")
    around = saved(found.groupBy("anchor", "around").agg(F.count("*").alias("n"), F.min(place).alias("p")), "surroundings")
    mixed = around.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    unlike = around.join(mixed.select("anchor", "kinds"), "anchor")
    wanted = unlike.groupBy(F.col("p.doc_id").alias("id"), F.col("p.key").alias("hash")).agg(
        F.collect_list(F.struct("anchor", "kinds", "n", "p.pos", "p.ahead", "p.behind")).alias("wanted"))
    bytes_ = F.col("text").cast("binary")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("key") == F.col("hash"))
    cut = docs.join(wanted, same).select("doc_id", "key", bytes_.alias("text"), F.explode("wanted").alias("w")).select(
        "doc_id", "key", "w.*", F.substring("text", F.col("w.pos") - F.col("w.ahead") + 1, F.col("w.ahead") + F.col("w.behind")).alias("text"))
    cut = saved(cut.distinct(), "passages")
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, key long, start long, end long"

    def spans(rows, starts):
        """Runs of window starts as byte spans of their documents."""
        out = []
        for (doc, key, pos), own in zip(rows, starts):
            if len(own):
                cuts = np.flatnonzero(np.diff(own) > least)
                out += [(doc, key, pos + int(a), pos + int(b) + least) for a, b in zip(own[np.append(0, cuts + 1)], own[np.append(cuts, len(own) - 1)])]
        return out

    def compare(batches):
        held, size = [], 0
        for batch in batches:
            for r in batch.to_pylist():
                if size > 1 << 20 and r["anchor"] != held[-1]["anchor"]:
                    yield solve(held, batch.schema.field("doc_id").type)
                    held, size = [], 0
                held.append(r)
                size += len(r["text"])
            doc_type = batch.schema.field("doc_id").type
        if held:
            yield solve(held, doc_type)

    def solve(rows, doc_type):
        groups = np.unique([r["anchor"] for r in rows], return_inverse=True)[1]
        starts = compare_block(groups, [r["text"] for r in rows], np.array([r["ahead"] for r in rows]), least)
        single = [(r, s) for r, s in zip(rows, starts) if r["n"] == 1]
        out = spans([(r["doc_id"], r["key"], r["pos"]) for r, _ in single], [s for _, s in single])
        columns = list(zip(*out)) or [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(columns[0], doc_type), *[pa.array(c, pa.int64()) for c in columns[1:]]], names=["doc_id", "key", "start", "end"])

    few = cut.where(F.col("kinds") <= group_limit).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, schema)

    def windows(batches):
        for batch in batches:
            for r in batch.to_pylist():
                text = np.frombuffer(r["text"], np.uint8)
                at = np.arange(len(text) - least + 1)
                h = span_hashes(prefix_hashes(text), at, at + least).view(np.int64)
                start = at + r["pos"] - r["ahead"]
                m = len(at)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["doc_id"]] * m, batch.schema.field("doc_id").type), pa.array(np.full(m, r["key"])), pa.array(start),
                     pa.array(start + least), pa.array(h), pa.array(np.full(m, r["n"]))], names=["doc_id", "key", "start", "end", "h", "n"])

    many = saved(cut.where(F.col("kinds") > group_limit).mapInArrow(windows, schema + ", h long, n long"), "windows")
    twice = many.select("doc_id", "key", "start", "h").distinct().groupBy("h").count().where("count > 1").select("h")
    hot = many.where("n = 1").join(twice, "h").select("doc_id", "key", "start", "end")
    equal = found.join(around.where("n > 1").select("anchor", "around"), ["anchor", "around"]).select(
        "doc_id", "key", (F.col("pos") - F.col("ahead")).alias("start"), (F.col("pos") + F.col("behind")).alias("end"))
    return few.union(hot).union(equal).groupBy("doc_id", "key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def remove_repeats(docs: DataFrame, least: int = 400) -> DataFrame:
    """``docs`` (doc_id, text) without the bytes of passages that also start anywhere else.

    Every copy goes, the first as well. Returns (doc_id, n_bytes, kept, removed): the remaining
    bytes joined together and the removed runs as (start, end). A null text is empty; rows
    that repeat a doc_id or have none are documents of their own.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", F.xxhash64("text").alias("key"), "text").where("text is not null")
    spans = repeated_spans(keyed, least)
    all_docs = docs.select("doc_id", F.xxhash64("text").alias("key"), "text")
    same = all_docs["doc_id"].eqNullSafe(spans["doc_id"]) & (all_docs["key"] == spans["key"])

    def strip(batches):
        for rows, buf, offsets in text_slices(batches):
            kept, removed = [], []
            for a, b, found in zip(offsets, offsets[1:], rows.column("spans").to_pylist()):
                edges = np.zeros(b - a + 1, np.int32)
                for s in found or ():
                    edges[s["start"]] += 1
                    edges[s["end"]] -= 1
                gone = np.cumsum(edges)[:-1] > 0
                turns = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
                kept.append(buf[a:b][~gone].tobytes())
                removed.append([{"start": s, "end": e} for s, e in zip(turns[::2], turns[1::2])])
            pairs = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(np.diff(offsets)), pa.array(kept, pa.binary()), pa.array(removed, pairs)],
                                             names=["doc_id", "n_bytes", "kept", "removed"])

    return all_docs.join(spans, same, "left").select(all_docs["doc_id"], "text", "spans").mapInArrow(
        strip, f"doc_id {kind}, n_bytes long, kept binary, removed array<struct<start: long, end: long>>")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents stripped of 400-byte repeats: sizes, removed runs, checksum and text of the rest.

    Where a cut leaves part of a character, the text has a replacement mark in its place.
    """
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(documents(spark, base_dir)).select(
        "doc_id", "n_bytes", size.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
