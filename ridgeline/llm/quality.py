"""Document quality: a kernel ridge classifier over statistics of the whole text.

Random Fourier features approximate a Gaussian kernel over a document's statistics.
Partitions sum their share of the normal equations, the small sums are solved once, and
isotonic regression turns ridge scores into probabilities.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.hashing import text_slices
from ridgeline.llm.tables import bound_batches, documents, saved, without_ids

#: What is measured of a text, in this order.
STATISTICS = (
    "log_bytes", "log_words", "mean_word", "long_words", "distinct_words", "top_word", "repeated_neighbours",
    "distinct_trigrams", "upper", "digits", "punctuation", "symbols", "non_ascii", "line_length", "distinct_lines",
    "sentence_length", "word_entropy", "compression",
)
_KINDS = np.zeros(256, np.int64)
_KINDS[65:91] = 1
_KINDS[48:58] = 2
_KINDS[[ord(c) for c in ".,;:!?'\"()-"]] = 3
_KINDS[[ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"]] = 4
_KINDS[128:] = 5


def text_statistics(text: bytes) -> list[float]:
    """The STATISTICS of one UTF-8 text; an empty text has zeros."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, m = len(text), len(words)
    kinds = np.bincount(_KINDS[np.frombuffer(text, np.uint8)], minlength=6) / n
    lengths = np.fromiter(map(len, words), np.int64, m)
    counts = np.fromiter(Counter(words).values(), np.int64)
    share = counts / m
    lines = [x for x in text.split(b"\n") if x]
    stops = text.count(b".") + text.count(b"!") + text.count(b"?") + 1
    trigrams = len(set(zip(words, words[1:], words[2:]))) / max(1, m - 2)
    return [
        np.log1p(n), np.log1p(m), lengths.mean(), (lengths > 20).mean(), len(counts) / m**0.8, share.max(),
        sum(map(bytes.__eq__, words, words[1:])) / m, trigrams, *kinds[1:],
        np.log1p(n / max(1, len(lines))), len(set(lines)) / max(1, len(lines)), np.log1p(m / stops),
        -(share * np.log(share)).sum() / np.log(m + 1), len(zlib.compress(text, 1)) / n,
    ]


def with_statistics(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One row (id, x) per row of ``docs``: the statistics of its whole text."""
    bound_batches(docs.sparkSession)

    def measure(batches):
        import pyarrow as pa

        for rows, buf, offsets in text_slices(batches):
            data = buf.tobytes()
            x = [text_statistics(data[a:b]) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(x, pa.list_(pa.float64()))], names=["id", "x"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), "text").mapInArrow(measure, f"id {kind}, x array<double>")


@dataclass
class QualityModel:
    """A fitted classifier; ``score`` maps rows of statistics to probabilities of label 1."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    seed: int
    width: float
    knots: np.ndarray
    values: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -6, 6)
        rng = np.random.default_rng(self.seed)
        n = len(self.weights) - 1 if len(self.weights) else 0
        w, phase = rng.normal(size=(x.shape[1], n)) / self.width, rng.uniform(0, 2 * np.pi, n)
        return np.hstack([np.cos(z @ w + phase) * np.sqrt(2 / max(1, n)), np.ones((len(x), 1))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(x), self.knots, self.values), 0.0, 1.0)


def fit_quality(labelled: DataFrame, n_features: int = 256, width: float = 4.0, ridge: float = 1e-3,
                partitions: int = 32, seed: int = 11) -> QualityModel:
    """Fit on rows (id, x, label 0/1); others are left out.

    A fifth of the ids, chosen by hash, only calibrates. Sums of ``n_features`` squared
    values come from at most ``partitions`` partitions. Without usable labels every
    document scores 1, so that nothing is rejected.
    """
    spark = labelled.sparkSession
    rows = labelled.where(F.col("label").isin(0, 1)).select(
        "x", F.col("label").cast("double").alias("y"), (F.pmod(F.xxhash64("id"), F.lit(5)) == 0).alias("calibrates"))
    d = len(STATISTICS)
    stats = rows.agg(F.count("*"), *[f(F.col("x")[i]) for i in range(d) for f in (F.mean, F.stddev_pop)]).first()
    if not stats[0]:
        return QualityModel(np.zeros(d), np.ones(d), np.zeros(n_features + 1), seed, width, np.zeros(1), np.ones(1))
    mean, scale = np.array(stats[1::2], float), np.array(stats[2::2], float)
    scale[scale < 1e-9] = 1.0
    model = QualityModel(mean, scale, np.zeros(n_features + 1), seed, width, np.zeros(1), np.ones(1))

    def sums(frames):
        a, b = np.zeros((n_features + 1,) * 2), np.zeros(n_features + 1)
        for f in frames:
            z = model.features(np.stack(f["x"].to_numpy())) if len(f) else np.zeros((0, n_features + 1))
            a += z.T @ z
            b += z.T @ f["y"].to_numpy()
        yield pd.DataFrame({"a": [a.ravel()], "b": [b]})

    parts = rows.where(~F.col("calibrates")).select("x", "y").repartition(partitions)
    a, b = np.zeros((n_features + 1,) * 2), np.zeros(n_features + 1)
    for part in parts.mapInPandas(sums, "a array<double>, b array<double>").toLocalIterator():
        a += np.array(part.a).reshape(a.shape)
        b += np.array(part.b)
    model.weights = np.linalg.solve(a + ridge * max(1.0, a[-1, -1]) * np.eye(len(b)) / n_features, b)

    def raw(frames):
        for f in frames:
            if len(f):
                yield pd.DataFrame({"raw": model.raw(np.stack(f["x"].to_numpy())).round(3), "y": f["y"]})

    held = rows.where("calibrates").select("x", "y").mapInPandas(raw, "raw double, y double")
    points = held.groupBy("raw").agg(F.mean("y").alias("label"), F.count("*").cast("double").alias("weight"))
    points = saved(points, "quality-calibration")
    if points.isEmpty():
        model.knots, model.values = np.array([0.0, 1.0]), np.array([0.0, 1.0])
        return model
    fitted = IsotonicRegression(featuresCol="raw", labelCol="label", weightCol="weight").fit(points)
    model.knots, model.values = fitted.boundaries.toArray(), fitted.predictions.toArray()
    return model


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """(id, score): the probability of label 1 for each row of ``statistics``."""

    def score(frames):
        for f in frames:
            if len(f):
                yield pd.DataFrame({"id": f["id"], "score": model.score(np.stack(f["x"].to_numpy()))})

    kind = statistics.schema["id"].dataType.simpleString()
    return statistics.select("id", "x").mapInPandas(score, f"id {kind}, score double")


def held_out(id_column) -> F.Column:
    """Whether a document is kept from training: a fifth of the ids, by checksum."""
    return F.crc32(id_column.cast("string").cast("binary")) % 5 == 0


def training_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """(id, label) of the documents that may be learnt from; ids with unlike labels are left out."""
    labels = spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet")
    return (labels.where("doc_id is not null and quality is not null").groupBy(F.col("doc_id").alias("id"))
            .agg(F.min("quality").alias("label"), F.max("quality").alias("high")).where("label = high").drop("high")
            .where(~held_out(F.col("id"))))


def document_quality(spark: SparkSession, base_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, learnt from labels outside the held-out fifth.

    Returns doc_id, held_out, score and predicted (1 from ``threshold`` on). Null and empty
    texts get the score of an empty text; a repeated row is scored each time; a null id is
    not held out and has no label.
    """
    stats = saved(with_statistics(documents(spark, base_dir)), "text-statistics")
    model = fit_quality(stats.join(training_labels(spark, base_dir), "id"))
    return score_quality(stats, model).select(
        F.col("id").alias("doc_id"), F.coalesce(held_out(F.col("id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` without the documents that score below ``threshold``; ``labels`` has id and label.

    Rows without an id stay, since no decision can name them.
    """
    stats = saved(with_statistics(docs), "text-statistics")
    model = fit_quality(stats.join(labels, "id"))
    rejected = score_quality(stats, model).where(F.col("score") < threshold).select(F.col("id").alias("doc_id")).distinct()
    return without_ids(docs, rejected)
