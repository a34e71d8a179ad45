"""Vectorised hashing of the texts in Arrow batches: substrings, words and word shingles.

A batch's texts are looked at as one byte array. Prefix sums of a polynomial over a
random byte table give the hash of any span in constant time, so that no Python runs
per word. All arithmetic is modulo 2**64; results depend on the bytes alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEPS = np.random.default_rng(20240229).integers(1, 2**63, size=8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES = np.random.default_rng(7).integers(1, 2**63, size=256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[32, 9, 10, 11, 12, 13]] = False
_POWERS: list[np.ndarray] = []


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, 1 << 20)
        inverse = np.uint64(pow(int(_BASE), -1, 2**64))
        _POWERS[:] = [np.concatenate([[np.uint64(1)], np.full(size - 1, b, np.uint64)]).cumprod(dtype=np.uint64)
                      for b in (_BASE, inverse)]
    return _POWERS[0], _POWERS[1]


def prefix_hashes(buf: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` reads the hash of any span of ``buf``."""
    out = np.zeros(len(buf) + 1, np.uint64)
    np.cumsum(_BYTES[buf] * _powers(len(buf) + 1)[0][: len(buf)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((prefix[ends] - prefix[starts]) * _powers(len(prefix))[1][starts])


def text_slices(batches, column: str = "text", max_bytes: int = 1 << 20) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, bytes of their texts, offsets) in slices of about ``max_bytes``, a longer text alone.

    A null text counts as empty.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))])
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + max_bytes, side="right")) - 1)
            part = texts.slice(at, to - at)
            first = np.frombuffer(part.buffers()[1], np.int64)[part.offset]
            size = int(ends[to] - ends[at])
            data = part.buffers()[2]
            buf = np.frombuffer(data, np.uint8)[first : first + size] if size else np.zeros(0, np.uint8)
            yield batch.slice(at, to - at), buf, ends[at : to + 1] - ends[at]
            at = to


def words(buf: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each text's first word.

    A word is a run of bytes other than ASCII white space.
    """
    inside = np.zeros(len(buf) + 2, bool)
    inside[1:-1] = _IN_WORD[buf]
    cut = np.zeros(len(buf) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return starts, ends, np.searchsorted(starts, offsets)


def shingles(buf: np.ndarray, offsets: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` lower-cased words, in order, and the index of each text's first.

    A text with fewer words has its whole sequence as one shingle; one without words has
    none. Also returns the byte span's first word index and the words' starts.
    """
    starts, ends, first = words(buf, offsets)
    h = span_hashes(prefix_hashes(_LOWER[buf]), starts, ends)
    n_words = np.diff(first)
    n = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    index = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(index[-1]) - np.repeat(index[:-1] - first[:-1], n)
    length = np.minimum(np.repeat(n_words, n), size)
    out = length.astype(np.uint64)
    for k in range(size):
        has = k < length
        out[has] += h[at[has] + k] * _STEPS[k]
    return mix(out), index, at, starts
