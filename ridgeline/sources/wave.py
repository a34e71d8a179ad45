"""Reading PCM audio files: the header's chunks, and levels from the samples."""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .files import read_media

_LEVELS = "label string, name string, sample_rate int, n_samples long, peak int, n_clipped long"


def pcm_samples(content: bytes) -> tuple[int, np.ndarray]:
    """Sample rate and 16-bit mono samples of a WAV file.

    Chunks are read by their sizes, so that extra ones before the samples do no harm; a file
    that was cut off yields the samples it still has.
    """
    if content[:4] != b"RIFF" or content[8:12] != b"WAVE":
        raise ValueError("not a WAV file")
    at, rate = 12, None
    while at + 8 <= len(content):
        kind, size = content[at : at + 4], struct.unpack_from("<I", content, at + 4)[0]
        if kind == b"fmt ":
            coding, channels, rate, _, _, bits = struct.unpack_from("<HHIIHH", content, at + 8)
            if (coding, channels, bits) != (1, 1, 16):
                raise ValueError("only 16-bit mono PCM is read")
        elif kind == b"data" and rate is not None:
            size = min(size, len(content) - at - 8)
            return rate, np.frombuffer(content, "<i2", size // 2, at + 8)
        at += 8 + size + size % 2
    raise ValueError("the file has no samples")


def read_levels(spark: SparkSession, root: str) -> DataFrame:
    """One row per WAV file below ``root/<label>/``: label, name, sample_rate, n_samples, peak, n_clipped.

    Samples are decoded in bulk, file by file; peak is the largest absolute value and a
    clipped sample has the largest that 16 bits allow on both sides.
    """
    def run(batches):
        for batch in batches:
            out = []
            for label, name, content in zip(*(batch.column(c) for c in ("label", "name", "content"))):
                rate, x = pcm_samples(content.as_buffer().to_pybytes())
                level = np.abs(x.astype(np.int32))
                out.append((label.as_py(), name.as_py(), rate, len(x), int(level.max(initial=0)), int((level >= 32767).sum())))
            types = [pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int32(), pa.int64()]
            names = [c.split()[0] for c in _LEVELS.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)] if out else [pa.array([], t) for t in types], names=names)

    return read_media(spark, root, "*.wav").select("label", "name", "content").mapInArrow(run, _LEVELS)
