"""Benchmark passages in documents: SimHash windows, multi-index lookup and exact similarity.

Windows of an item's own length slide over a document; a document shorter than the item is
one window, compared without fingerprints. Two 128-bit fingerprints within the
radius agree in one of eight blocks up to a few bits, so an index of every such variant
misses none of them. The weighted 5-word shingles of window and item then decide.
"""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.hashing import mix, prefix_hashes, shingles, span_hashes, text_slices, words
from ridgeline.llm.tables import bound_batches, documents, without_ids

_BLOCKS = 8
#: Fingerprints up to this many bits apart are found: some block then differs in three at most.
RADIUS = 31
_NEAR = np.array([sum(1 << b for b in bits) for n in range(RADIUS // _BLOCKS + 1) for bits in combinations(range(16), n)], np.int64)
_ONES = np.array([bin(i).count("1") for i in range(1 << 16)], np.uint8)


def fold_case(buf: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts without differences of case in any script, and their new offsets.

    A letter may change its length ("ß" becomes "ss"), but every word keeps its place in order.
    """
    data = buf.tobytes()
    texts = [data[a:b].decode("utf-8", "surrogateescape").casefold().encode("utf-8", "surrogateescape")
             for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    return np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)


def word_signs(hashes: np.ndarray) -> np.ndarray:
    """128 signs for each word hash."""
    wide = np.stack([hashes, mix(hashes + np.uint64(1))], axis=1)
    return np.unpackbits(wide.view(np.uint8), axis=1).astype(np.int32) * 2 - 1


def fingerprints(running: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """SimHash of the windows of ``length`` words at ``starts``, as eight 16-bit blocks each."""
    return np.packbits(running[starts + length] > running[starts], axis=1).view(np.uint16)


class ItemIndex:
    """The benchmark items of one block, ready for lookup in every worker."""

    def __init__(self, items: list[tuple[object, str]], size: int = 5):
        data = [(i, (t or "").casefold().encode()) for i, t in items]
        buf = np.frombuffer(b"".join(t for _, t in data), np.uint8)
        offsets = np.concatenate([[0], np.cumsum([len(t) for _, t in data])]).astype(np.int64)
        hashes, index, _, _ = shingles(buf, offsets, size)
        starts, ends, first = words(buf, offsets)
        running = running_signs(span_hashes(prefix_hashes(buf), starts, ends))
        use = [k for k in range(len(data)) if first[k + 1] - first[k] >= size]
        self.ids = [data[k][0] for k in use]
        self.lengths = np.array([first[k + 1] - first[k] for k in use], np.int64)
        self.bags = [Counter(hashes[index[k] : index[k + 1]].tolist()) for k in use]
        self.marks = np.array([fingerprints(running, first[k : k + 1], n)[0] for k, n in zip(use, self.lengths)], np.uint16).reshape(-1, _BLOCKS)
        #: the items that hold each shingle
        self.holders: dict[int, list[int]] = {}
        for k, bag in enumerate(self.bags):
            for h in bag:
                self.holders.setdefault(h, []).append(k)
        self.known = np.unique(np.array([h for bag in self.bags for h in bag], np.uint64))
        self.seen = np.zeros(1 << 20, bool)
        self.seen[(self.known & np.uint64((1 << 20) - 1)).astype(np.int64)] = True
        # one entry for every item, block and variant of the block within reach
        keys = (np.arange(_BLOCKS)[None, :, None] << 16) + (self.marks.astype(np.int64)[:, :, None] ^ _NEAR)
        order = np.argsort(keys.ravel(), kind="stable")
        self.keys = keys.ravel()[order]
        self.items = (order // (_BLOCKS * len(_NEAR))).astype(np.int32)

    def hits(self, hashes: np.ndarray) -> np.ndarray:
        """Where ``hashes`` has a shingle of any item."""
        at = np.flatnonzero(self.seen[(hashes & np.uint64((1 << 20) - 1)).astype(np.int64)])
        return at[np.isin(hashes[at], self.known)]

    def likeness(self, item: int, hashes: np.ndarray) -> float:
        """Weighted Jaccard similarity of an item and a window with these shingles."""
        bag, window = self.bags[item], Counter(hashes.tolist())
        common = (bag & window).total()
        return common / (bag.total() + window.total() - common)

    def longer(self, hashes: np.ndarray, length: int) -> list[int]:
        """Items of more than ``length`` words that have one of the shingles."""
        return sorted({k for h in set(hashes.tolist()) for k in self.holders.get(h, ()) if self.lengths[k] > length})

    def near(self, marks: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """(window, item) pairs within the radius, for items of ``length`` words."""
        keys = (np.arange(_BLOCKS) << 16) + marks.astype(np.int64)
        low, high = (np.searchsorted(self.keys, keys.ravel(), side=s) for s in ("left", "right"))
        n = high - low
        window = np.repeat(np.arange(len(keys)).repeat(_BLOCKS), n)
        item = self.items[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)]
        fits = self.lengths[item] == length
        both = np.unique(window[fits].astype(np.int64) * len(self.ids) + item[fits])
        window, item = both // len(self.ids), both % len(self.ids)
        close = _ONES[marks[window] ^ self.marks[item]].sum(axis=1) <= RADIUS
        return window[close], item[close]


def running_signs(hashes: np.ndarray) -> np.ndarray:
    out = np.zeros((len(hashes) + 1, 128), np.int32)
    np.cumsum(word_signs(hashes), axis=0, out=out[1:])
    return out


def best_windows(index: ItemIndex, hashes: np.ndarray, word_hashes: np.ndarray, similarity: float, size: int = 5) -> dict[int, tuple[float, int]]:
    """For each item found in a document: its best similarity and the window's first word.

    ``hashes`` are the document's shingles in order. A window without any shingle of an item
    has similarity 0, so only windows that hold one get a fingerprint.
    """
    found: dict[int, tuple[float, int]] = {}
    hits = index.hits(hashes)
    if not len(hits) or len(word_hashes) < size:
        return found
    for group in np.split(hits, np.flatnonzero(np.diff(hits) > 2 * index.lengths.max()) + 1):
        for at in range(0, len(group), 4096):
            part = group[at : at + 4096]
            begin = max(0, int(part[0]) - int(index.lengths.max()))
            stop = min(len(word_hashes), int(part[-1]) + int(index.lengths.max()) + size)
            running = running_signs(word_hashes[begin:stop])
            for n in np.unique(index.lengths).tolist():
                reach = np.zeros(stop - begin + 2, np.int32)
                np.add.at(reach, np.maximum(part - begin - (n - size), 0), 1)
                np.add.at(reach, part - begin + 1, -1)
                starts = np.flatnonzero(np.cumsum(reach[: max(0, stop - begin - n + 1)]) > 0)
                for w in range(0, len(starts), 8192):
                    own = starts[w : w + 8192]
                    for s, i in zip(*index.near(fingerprints(running, own, n), n)):
                        first = begin + int(own[s])
                        score = index.likeness(i, hashes[first : first + n - size + 1])
                        if score >= similarity and (score, -first) > (found.get(i, (0, 0))[0], -found.get(i, (0, 0))[1]):
                            found[i] = (score, first)
    if len(word_hashes) < index.lengths.max():
        for i in index.longer(hashes[hits], len(word_hashes)):
            score = index.likeness(i, hashes)
            if score >= similarity:
                found[i] = (score, 0)
    return found


def find_passages(docs: DataFrame, items: DataFrame, similarity: float = 0.75, block: int = 1000, size: int = 5) -> DataFrame:
    """Benchmark ``items`` (item_id, text) that occur in ``docs`` (doc_id, text).

    Returns doc_id, item_id, similarity, start and end (code points) of the best window for
    each pair. Case does not matter, in any script. Items go over the documents in blocks of ``block``, each small enough for every
    worker. Items and documents of fewer than ``size`` words match nothing; null texts are
    empty; repeated items count once.
    """
    bound_batches(docs.sparkSession)
    item_type = items.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {item_type}, similarity double, start long, end long"
    once = items.select("item_id", "text").where("text is not null").distinct().orderBy("item_id", "text")

    def search(chunk):
        def run(batches):
            index = ItemIndex(chunk, size)
            for rows, buf, offsets in text_slices(batches):
                out = []
                folded, cuts = fold_case(buf, offsets)
                hashes, at, _, starts = shingles(folded, cuts, size)
                _, ends, first = words(folded, cuts)
                docs_hit = np.unique(np.searchsorted(at, index.hits(hashes), side="right") - 1) if index.ids else []
                for d in docs_hit:
                    own = slice(first[d], first[d + 1])
                    h = span_hashes(prefix_hashes(folded[cuts[d] : cuts[d + 1]]), starts[own] - cuts[d], ends[own] - cuts[d])
                    found = best_windows(index, hashes[at[d] : at[d + 1]], h, similarity, size)
                    if not found:
                        continue
                    text = buf[offsets[d] : offsets[d + 1]]
                    begins, stops, _ = words(text, np.array([0, len(text)]))
                    letters = np.concatenate([[0], np.cumsum((text & 0xC0) != 0x80)])
                    for i, (score, w) in found.items():
                        a, b = begins[w], stops[min(w + index.lengths[i], len(stops)) - 1]
                        out.append((rows.column(0)[int(d)].as_py(), index.ids[i], score, int(letters[a]), int(letters[b])))
                types = [rows.schema.field(0).type, item_arrow, pa.float64(), pa.int64(), pa.int64()]
                names = ["doc_id", "item_id", "similarity", "start", "end"]
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in out], schema=pa.schema(list(zip(names, types))))
        return docs.select("doc_id", "text").mapInArrow(run, schema)

    item_arrow = {"string": pa.string(), "int": pa.int32()}.get(item_type, pa.int64())
    found, chunk = docs.sparkSession.createDataFrame([], schema), []
    for row in once.toLocalIterator():
        chunk.append((row.item_id, row.text))
        if len(chunk) == block:
            found, chunk = found.union(search(chunk)), []
    return found.union(search(chunk)) if chunk else found


def benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/benchmark.parquet")


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and where it stands."""
    return find_passages(documents(spark, base_dir), benchmark(spark, base_dir))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold an item. Rows without a doc_id stay."""
    return without_ids(docs, find_passages(docs, items))
