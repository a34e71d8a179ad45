"""Mel band energies and cepstral coefficients of magnitude spectra.

Filterbanks depend only on a clip's sample rate and the frame length, so each task
builds the few it meets once and applies them to a whole Arrow batch of frames as
one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

N_MELS = 26
N_CEPSTRA = 13


def hz_to_mel(f: np.ndarray) -> np.ndarray:
    return 2595.0 * np.log10(1.0 + f / 700.0)


def mel_to_hz(m: np.ndarray) -> np.ndarray:
    return 700.0 * (10.0 ** (m / 2595.0) - 1.0)


def mel_filterbank(sample_rate: float, n_bins: int, n_mels: int = N_MELS) -> np.ndarray:
    """(n_mels, n_bins) triangular filters evenly spaced in mel from 0 Hz to half the sample rate."""
    frame = 2 * (n_bins - 1)
    freqs = np.arange(n_bins) * sample_rate / frame
    edges = mel_to_hz(np.linspace(0.0, hz_to_mel(np.array(sample_rate / 2.0)), n_mels + 2))
    bank = np.zeros((n_mels, n_bins))
    for j in range(n_mels):
        lo, mid, hi = edges[j], edges[j + 1], edges[j + 2]
        up = (freqs - lo) / (mid - lo) if mid > lo else np.zeros_like(freqs)
        down = (hi - freqs) / (hi - mid) if hi > mid else np.zeros_like(freqs)
        bank[j] = np.clip(np.minimum(up, down), 0.0, None)
    return bank


def dct_matrix(n_in: int, n_out: int) -> np.ndarray:
    """Orthonormal DCT-II rows 0..n_out-1 for inputs of length n_in."""
    k = np.arange(n_out)[:, None]
    n = np.arange(n_in)[None, :]
    m = np.cos(np.pi * k * (2 * n + 1) / (2 * n_in)) * np.sqrt(2.0 / n_in)
    m[0] /= np.sqrt(2.0)
    return m


def band_energies(spec_with_rate: DataFrame, n_mels: int = N_MELS, n_cepstra: int = N_CEPSTRA) -> DataFrame:
    """clip_id, frame, mel (band energies of power), mfcc (DCT of the log band energies).

    Input columns: clip_id, frame, magnitudes, sample_rate.
    """
    dct = dct_matrix(n_mels, n_cepstra)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        banks: dict[tuple[float, int], np.ndarray] = {}
        for b in batches:
            if b.empty:
                continue
            power = np.stack(b["magnitudes"].to_numpy()) ** 2
            mel = np.zeros((len(b), n_mels))
            for rate in b["sample_rate"].unique():
                key = (float(rate), power.shape[1])
                if key not in banks:
                    banks[key] = mel_filterbank(float(rate), power.shape[1], n_mels)
                rows = (b["sample_rate"] == rate).to_numpy()
                mel[rows] = power[rows] @ banks[key].T
            mfcc = np.log(mel + 1e-10) @ dct.T
            yield pd.DataFrame({"clip_id": b["clip_id"], "frame": b["frame"], "mel": list(mel), "mfcc": list(mfcc)})

    return spec_with_rate.mapInPandas(run, "clip_id long, frame int, mel array<double>, mfcc array<double>")


def area_moments(bands: DataFrame, surface: str = "mfcc") -> DataFrame:
    """Raw and central two-dimensional moments of each clip's surface over (frame, coefficient).

    Columns: clip_id, m00, m10, m01, m11, m20, m02, centroid_frame, centroid_coef, mu11, mu20, mu02.
    """
    cells = bands.select("clip_id", F.col("frame").cast("double").alias("t"), F.posexplode(surface).alias("c", "v"))
    t, c, v = F.col("t"), F.col("c").cast("double"), F.col("v")
    m = cells.groupBy("clip_id").agg(
        F.sum(v).alias("m00"), F.sum(t * v).alias("m10"), F.sum(c * v).alias("m01"), F.sum(t * c * v).alias("m11"),
        F.sum(t * t * v).alias("m20"), F.sum(c * c * v).alias("m02"),
    )
    ct = F.try_divide(F.col("m10"), F.col("m00"))
    cc = F.try_divide(F.col("m01"), F.col("m00"))
    return m.select(
        "clip_id", "m00", "m10", "m01", "m11", "m20", "m02", ct.alias("centroid_frame"), cc.alias("centroid_coef"),
    ).select(
        "*",
        (F.col("m11") - F.col("centroid_frame") * F.col("m01")).alias("mu11"),
        (F.col("m20") - F.col("centroid_frame") * F.col("m10")).alias("mu20"),
        (F.col("m02") - F.col("centroid_coef") * F.col("m01")).alias("mu02"),
    )


def note_frequencies(sample_rate: float, lowest: float = 110.0, steps: int = 12) -> np.ndarray:
    """Frequencies of the notes from ``lowest`` up to below half the sample rate, ``steps`` to the octave."""
    notes = lowest * 2.0 ** (np.arange(max(0, int(np.ceil(steps * np.log2(max(sample_rate / 2 / lowest, 1.0)))) + 1)) / steps)
    return notes[notes < sample_rate / 2]


def note_energies(samples_with_rate: DataFrame, lowest: float = 110.0, steps: int = 12, block: int = 1 << 16) -> DataFrame:
    """clip_id, note, frequency, energy: constant-Q energy of every note, averaged over its windows.

    A note's windows are as long as it takes to tell it from the next note, so lower notes
    have longer ones; they follow each other from position 0 to the clip's last sample, and
    missing samples count as 0. ``samples_with_rate`` has clip_id, pos, amp and sample_rate.
    Clips are cut into blocks of positions, and a window's sum is put together from its blocks.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for clip, rate, xs in zip(b["clip_id"], b["sample_rate"], b["xs"]):
                pos = np.array([x["pos"] for x in xs], np.int64)
                amp = np.array([x["amp"] for x in xs])
                for note, f in enumerate(note_frequencies(rate, lowest, steps)):
                    width = round(rate / (f * (2 ** (1 / steps) - 1)))
                    turn = amp * np.exp(-2j * np.pi * f / rate * pos)
                    windows, inverse = np.unique(pos // width, return_inverse=True)
                    yield pd.DataFrame({
                        "clip_id": clip, "note": np.int32(note), "frequency": f, "width": width, "window": windows,
                        "re": np.bincount(inverse, turn.real), "im": np.bincount(inverse, turn.imag), "last": pos.max()})

    blocks = samples_with_rate.groupBy("clip_id", "sample_rate", F.floor(F.col("pos") / block).alias("_b")).agg(
        F.collect_list(F.struct("pos", "amp")).alias("xs")).select("clip_id", "sample_rate", "xs")
    parts = blocks.mapInPandas(run, "clip_id long, note int, frequency double, width long, window long, re double, im double, last long")
    windows = parts.groupBy("clip_id", "note", "frequency", "width", "window").agg(
        F.sum("re").alias("re"), F.sum("im").alias("im"), F.max("last").alias("last"))
    energy = (F.pow("re", 2) + F.pow("im", 2)) * F.pow(2 / F.col("width"), 2)
    return windows.groupBy("clip_id", "note", "frequency", "width").agg(F.sum(energy).alias("e"), F.max("last").alias("last")).select(
        "clip_id", "note", "frequency", F.round(F.col("e") / (F.floor(F.col("last") / F.col("width")) + 1), 9).alias("energy"))
