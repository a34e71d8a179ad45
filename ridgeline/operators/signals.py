"""Audio signal features over long sample tables (clip_id, pos, amp).

Work that needs neighbouring samples is split into fixed blocks of positions, so a
very long clip spreads over many tasks instead of one: values just past a block's
end are copied into that block as a halo, and sequential quantities (the previous
sample) are stitched across blocks through a small per-block summary. Frames of
256 positions are grouped, and their spectra computed with NumPy's FFT on whole
Arrow batches of frames.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1 << 16
FRAME = 256
N_BINS = FRAME // 2 + 1


def clean_samples(samples: DataFrame) -> DataFrame:
    """One row per (clip_id, pos), NaN amplitudes dropped."""
    return samples.where(~F.isnan("amp") & F.col("amp").isNotNull()).dropDuplicates(["clip_id", "pos"]).select(
        "clip_id", "pos", "amp"
    )


def _non_negative(c: Column) -> Column:
    return c >= 0


def zero_crossings(s: DataFrame) -> DataFrame:
    """clip_id, n_samples, crossings, rate: sign changes between consecutive present samples."""
    blk = s.withColumn("_b", F.floor(F.col("pos") / BLOCK))
    w = Window.partitionBy("clip_id", "_b").orderBy("pos")
    inner = blk.withColumn("_prev", F.lag("amp").over(w)).groupBy("clip_id").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count_if(F.col("_prev").isNotNull() & (_non_negative(F.col("_prev")) != _non_negative(F.col("amp")))).alias("_c"),
    )
    ends = blk.groupBy("clip_id", "_b").agg(F.min_by("amp", "pos").alias("_first"), F.max_by("amp", "pos").alias("_last"))
    across = ends.withColumn("_prev_last", F.lag("_last").over(Window.partitionBy("clip_id").orderBy("_b"))).groupBy(
        "clip_id"
    ).agg(
        F.count_if(F.col("_prev_last").isNotNull() & (_non_negative(F.col("_prev_last")) != _non_negative(F.col("_first")))).alias("_x")
    )
    return inner.join(across, "clip_id").select(
        "clip_id", "n_samples", (F.col("_c") + F.col("_x")).alias("crossings"),
        F.when(F.col("n_samples") > 1, (F.col("_c") + F.col("_x")) / (F.col("n_samples") - 1)).alias("rate"),
    )


def lagged_products(s: DataFrame, key: str, order: str, value: str, max_lag: int, block: int = BLOCK) -> DataFrame:
    """key, lag, r: sums of value(p) * value(p + lag) for lags 0..max_lag over present positions.

    Rows within ``max_lag`` after a block's start are copied into the previous block as a
    halo, so each block sees every pair that starts inside it.
    """
    main = s.select(key, order, value, F.floor(F.col(order) / block).alias("_b"), F.lit(False).alias("_halo"))
    halo = s.where((F.pmod(F.col(order), F.lit(block)) < max_lag) & (F.col(order) >= block)).select(
        key, order, value, (F.floor(F.col(order) / block) - 1).alias("_b"), F.lit(True).alias("_halo")
    )
    u = main.unionByName(halo)
    w = Window.partitionBy(key, "_b").orderBy(order)
    for lag in range(1, max_lag + 1):
        u = u.withColumn(f"_a{lag}", F.sum(value).over(w.rangeBetween(lag, lag)))
    own = u.where(~F.col("_halo"))
    sums = [F.sum(F.col(value) * F.col(value)).alias("r0")] + [
        F.coalesce(F.sum(F.col(value) * F.col(f"_a{lag}")), F.lit(0.0)).alias(f"r{lag}") for lag in range(1, max_lag + 1)
    ]
    wide = own.groupBy(key).agg(*sums)
    stack = F.array(*[F.struct(F.lit(lag).alias("lag"), F.col(f"r{lag}").alias("r")) for lag in range(max_lag + 1)])
    return wide.select(key, F.col("r0"), F.explode(stack).alias("x")).select(
        key, F.col("x.lag").cast("int").alias("lag"), F.col("x.r").alias("r"), "r0"
    )


def autocorrelation(s: DataFrame, max_lag: int = 8) -> DataFrame:
    """clip_id, lag, r, rn = r / r(0) (null when r(0) is 0)."""
    return lagged_products(s, "clip_id", "pos", "amp", max_lag).select(
        "clip_id", "lag", "r", F.when(F.col("r0") != 0, F.col("r") / F.col("r0")).alias("rn")
    )


def frame_rms(s: DataFrame, frame: int = 64) -> DataFrame:
    """clip_id, frame, n, sumsq, rms per frame of ``frame`` positions that holds samples."""
    return s.groupBy("clip_id", F.floor(F.col("pos") / frame).cast("long").alias("frame")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("amp") * F.col("amp")).alias("sumsq")
    ).withColumn("rms", F.sqrt(F.col("sumsq") / F.col("n")))


def frame_energy(s: DataFrame, frame: int = 64) -> DataFrame:
    """clip_id, rms, n_frames, low_energy_share (frames whose RMS is below the clip's mean frame RMS)."""
    frames = frame_rms(s, frame)
    clip = frames.groupBy("clip_id").agg(
        F.sqrt(F.sum("sumsq") / F.sum("n")).alias("rms"), F.count(F.lit(1)).alias("n_frames"),
        F.avg("rms").alias("_mean"),
    )
    low = frames.join(clip.select("clip_id", "_mean"), "clip_id").groupBy("clip_id").agg(
        F.count_if(F.col("rms") < F.col("_mean")).alias("_low")
    )
    return clip.join(low, "clip_id").select(
        "clip_id", "rms", "n_frames", (F.col("_low") / F.col("n_frames")).alias("low_energy_share")
    )


def beat_features(s: DataFrame, frame: int = 64, max_lag: int = 32) -> DataFrame:
    """clip_id, strongest_lag, strength, total over the autocorrelation of the frame-RMS series.

    Lags run 1..min(T - 1, max_lag) with T = max pos div frame + 1; frames without
    samples have energy 0 and add nothing, so only present frames are paired.
    """
    e = frame_rms(s, frame).select("clip_id", "frame", "rms")
    r = lagged_products(e, "clip_id", "frame", "rms", max_lag, block=BLOCK).where("lag > 0")
    span = s.groupBy("clip_id").agg((F.floor(F.max("pos") / frame) + 1).cast("long").alias("T"))
    # a descending sequence(1, 0) would not be empty, so clips with T < 2 get no lags explicitly
    upto = F.least(F.col("T") - 1, F.lit(max_lag)).cast("int")
    lags = span.select(
        "clip_id", F.explode(F.when(upto >= 1, F.sequence(F.lit(1), upto)).otherwise(F.array().cast("array<int>"))).alias("lag")
    )
    series = lags.join(r.select("clip_id", "lag", "r"), ["clip_id", "lag"], "left").fillna(0.0, ["r"])
    best = series.groupBy("clip_id").agg(
        F.max_by(F.struct(F.col("r"), (-F.col("lag")).alias("neg")), F.struct(F.col("r"), (-F.col("lag")))).alias("b"),
        F.sum("r").alias("total"),
    )
    return span.join(best, "clip_id", "left").select(
        "clip_id", (-F.col("b.neg")).cast("int").alias("strongest_lag"), F.col("b.r").alias("strength"),
        F.coalesce(F.col("total"), F.lit(0.0)).alias("total"),
    )


def frames(s: DataFrame, frame: int = FRAME) -> DataFrame:
    """clip_id, frame, offsets, amps: the samples of each frame holding any (at most ``frame`` of them)."""
    g = s.groupBy("clip_id", F.floor(F.col("pos") / frame).cast("int").alias("frame")).agg(
        F.collect_list(F.struct(F.pmod(F.col("pos"), F.lit(frame)).cast("int").alias("n"), F.col("amp").alias("a"))).alias("pts")
    )
    return g.select("clip_id", "frame", F.col("pts.n").alias("offsets"), F.col("pts.a").alias("amps"))


def _dense(offsets: pd.Series, amps: pd.Series, frame: int) -> np.ndarray:
    """One row of ``frame`` values per frame; positions without a sample stay 0."""
    x = np.zeros((len(offsets), frame))
    if len(offsets):
        lengths = offsets.map(len).to_numpy()
        rows = np.repeat(np.arange(len(offsets)), lengths)
        if rows.size:
            x[rows, np.concatenate(offsets.to_numpy()).astype(np.int64)] = np.concatenate(amps.to_numpy())
    return x


def spectra(s: DataFrame, frame: int = FRAME) -> DataFrame:
    """clip_id, frame, magnitudes (array of frame // 2 + 1 bins): |DFT| of each frame, missing samples as 0."""

    def fft(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            mags = np.abs(np.fft.rfft(_dense(b["offsets"], b["amps"], frame), axis=1))
            yield pd.DataFrame({"clip_id": b["clip_id"], "frame": b["frame"], "magnitudes": list(mags)})

    return frames(s, frame).mapInPandas(fft, "clip_id long, frame int, magnitudes array<double>")


def spectrum_rows(spec: DataFrame) -> DataFrame:
    """clip_id, frame, bin, magnitude, power: one row per bin."""
    return spec.select("clip_id", "frame", F.posexplode("magnitudes").alias("bin", "magnitude")).select(
        "clip_id", "frame", F.col("bin").cast("int").alias("bin"), "magnitude",
        (F.col("magnitude") * F.col("magnitude")).alias("power"),
    )


def _total(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v)


def spectral_shape(spec: DataFrame) -> DataFrame:
    """clip_id, frame, centroid, spread (power-weighted over bins), variability (population stddev of m)."""
    m = F.col("magnitudes")
    p = F.transform(m, lambda x: x * x)
    tot = _total(p)
    centroid = F.try_divide(_total(F.transform(p, lambda v, k: k * v)), tot)
    out = spec.select("clip_id", "frame", m.alias("m"), p.alias("p"), tot.alias("tot"), centroid.alias("centroid"))
    spread = F.sqrt(F.try_divide(
        _total(F.transform(F.col("p"), lambda v, k: (k - F.col("centroid")) * (k - F.col("centroid")) * v)), F.col("tot")
    ))
    n = F.size("m")
    mean = _total(F.col("m")) / n
    var = _total(F.transform(F.col("m"), lambda x: (x - mean) * (x - mean))) / n
    return out.select(
        "clip_id", "frame",
        F.when(F.col("tot") > 0, F.col("centroid")).alias("centroid"),
        F.when(F.col("tot") > 0, spread).alias("spread"),
        F.sqrt(var).alias("variability"),
    )


def spectral_rolloff(spec: DataFrame, share: float = 0.85) -> DataFrame:
    """clip_id, frame, rolloff_bin: first bin whose cumulative power reaches ``share`` of the total."""
    power = spec.select("clip_id", "frame", F.transform("magnitudes", lambda x: x * x).alias("_power"))
    # a column of its own, so that it isn't summed anew for every bin
    power = power.withColumn("_enough", _total(F.col("_power")) * share)

    def add(seen: Column, value: Column) -> Column:
        total = seen["total"] + value
        return F.struct(total.alias("total"), (seen["below"] + F.when(total < F.col("_enough"), 1).otherwise(0)).alias("below"))

    below = F.aggregate("_power", F.struct(F.lit(0.0).alias("total"), F.lit(0).alias("below")), add, lambda seen: seen["below"])
    return power.select("clip_id", "frame", F.when(F.col("_enough") > 0, below).alias("rolloff_bin"))


def spectral_flux(spec: DataFrame) -> DataFrame:
    """clip_id, frame, flux: squared change of magnitudes from the frame just before (when it exists)."""
    prev = spec.select("clip_id", (F.col("frame") + 1).alias("frame"), F.col("magnitudes").alias("_prev"))
    return spec.join(prev, ["clip_id", "frame"]).select(
        "clip_id", "frame",
        _total(F.zip_with("magnitudes", "_prev", lambda a, b: (a - b) * (a - b))).alias("flux"),
    )


def spectral_peaks(spec: DataFrame) -> DataFrame:
    """clip_id, frame, n_peaks (strict local maxima in bins 1..n-2), compactness (log-magnitude roughness)."""
    m = F.col("magnitudes")
    inner = F.sequence(F.lit(1), F.size(m) - 2)

    def at(k: Column) -> Column:
        return F.element_at(m, k + 1)

    peaks = F.size(F.filter(inner, lambda k: (at(k) > at(k - 1)) & (at(k) > at(k + 1))))
    good = F.filter(inner, lambda k: (at(k - 1) > 0) & (at(k) > 0) & (at(k + 1) > 0))
    rough = F.aggregate(
        good, F.lit(0.0),
        lambda acc, k: acc + F.abs(F.ln(at(k)) - (F.ln(at(k - 1)) + F.ln(at(k)) + F.ln(at(k + 1))) / 3),
    )
    return spec.select("clip_id", "frame", peaks.cast("int").alias("n_peaks"), rough.alias("compactness"))
