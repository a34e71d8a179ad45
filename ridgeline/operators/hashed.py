"""Text classification over hashed terms: a saved model of fixed width that scores a stream in one pass.

Terms are hashed to one of 2**20 features, so no vocabulary has to be looked up. The fitted
multinomial Naive Bayes weights are a small matrix, which every worker holds; scoring a post
adds up the rows of its features and needs no join and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as tf

WIDTH = 1 << 20
#: The largest matrix that workers are given.
MOST_BYTES = 1 << 30


def hashed_terms(text: Column | str) -> Column:
    """Features of a text's normalized terms in ascending order, one for each occurrence."""
    kept = F.filter(tf.letter_tokens(text), lambda t: (F.length(t) > 2) & ~F.array_contains(F.lit(tf.STOP_WORDS), t))
    return F.array_sort(F.transform(kept, lambda t: F.pmod(F.xxhash64(t), F.lit(WIDTH)).cast("int")))


@dataclass
class HashedModel:
    labels: list[str]
    row_of: np.ndarray   # feature to its row in weights; 0 for features that were never seen
    weights: np.ndarray  # log likelihoods of the labels; row 0 is that of an unseen feature
    priors: np.ndarray

    def predict(self, rows: DataFrame, features: str = "features") -> DataFrame:
        """``rows`` without ``features`` but with ``prediction``, the likeliest label, ties to the first."""
        model = rows.sparkSession.sparkContext.broadcast((self.labels, self.row_of, self.weights, self.priors))
        kept = [f for f in rows.schema.fields if f.name != features]

        def run(batches):
            labels, row_of, weights, priors = model.value
            for batch in batches:
                if not batch.num_rows:
                    continue
                lists = batch.column(features)
                offsets = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())]).astype(np.int64)
                sums = np.zeros((batch.num_rows, len(labels)))
                full = np.flatnonzero(np.diff(offsets))
                if len(full):
                    sums[full] = np.add.reduceat(weights[row_of[lists.flatten().to_numpy()]], offsets[full], axis=0)
                best = (sums + priors).round(9).argmax(axis=1)
                yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(labels).take(pa.array(best))],
                                                 names=[*(f.name for f in kept), "prediction"])

        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", prediction string"
        return rows.mapInArrow(run, schema)


def fit(rows: DataFrame, path: str, smoothing: float = 0.1) -> HashedModel:
    """Fit on ``rows`` (label, features), save the model below ``path`` and load it."""
    counts = rows.select("label", F.explode("features").alias("feature")).groupBy("label", "feature").agg(F.count(F.lit(1)).alias("n"))
    counts.write.mode("overwrite").parquet(f"{path}/counts")
    rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).coalesce(1).write.mode("overwrite").parquet(f"{path}/labels")
    return load(rows.sparkSession, path, smoothing)


def load(spark: SparkSession, path: str, smoothing: float = 0.1) -> HashedModel:
    """The model saved below ``path``. Raises if features times labels would not fit in a worker."""
    counts = spark.read.parquet(f"{path}/counts")
    n_labels, n_features = spark.read.parquet(f"{path}/labels").count(), counts.select("feature").distinct().count()
    if not n_labels:
        raise ValueError("no labelled row to learn from")
    if 8 * n_labels * (n_features + 1) > MOST_BYTES:
        raise ValueError(f"{n_labels} labels over {n_features} features are too many for one worker; leave out rare labels")
    known = spark.read.parquet(f"{path}/labels").orderBy("label").toPandas()
    table = counts.toPandas()
    seen = np.unique(table["feature"].to_numpy(np.int64))
    row_of = np.zeros(WIDTH, np.int32)
    row_of[seen] = np.arange(1, len(seen) + 1)
    grid = np.full((len(seen) + 1, n_labels), smoothing)
    if len(table):
        np.add.at(grid, (row_of[table["feature"]], np.searchsorted(known["label"].to_numpy(str), table["label"].to_numpy(str))), table["n"])
    n = known["n"].to_numpy(float)
    return HashedModel(known["label"].tolist(), row_of, np.log(grid / grid.sum(axis=0)), np.log(n / n.sum()))
