"""Multinomial Naive Bayes over TF-IDF long tables, fitted and applied with joins and aggregations.

The model is three small tables: the IDF of the training corpus, the label index
(labels alphabetical from 0) with log priors, and the log likelihood of every
(label, term) pair of the vocabulary. Scoring joins a document's terms to their weights
for all labels and sums per document, so one document's prediction never
depends on the others scored with it, and the IDF is always the training one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import text as tx

#: Up to so many likelihoods a model's weights are sent to every worker; larger ones are joined by a shuffle.
MOST_SENT = 2_000_000


@dataclass
class TopicModel:
    idf: DataFrame          # term, df, n_docs, idf
    labels: DataFrame       # label, label_index, log_prior
    likelihood: DataFrame   # label, term, log_likelihood

    def save(self, path: str) -> None:
        self.idf.write.mode("overwrite").parquet(f"{path}/idf")
        self.labels.write.mode("overwrite").parquet(f"{path}/labels")
        self.likelihood.write.mode("overwrite").parquet(f"{path}/likelihood")

    @staticmethod
    def load(spark: SparkSession, path: str) -> TopicModel:
        return TopicModel(
            spark.read.parquet(f"{path}/idf"), spark.read.parquet(f"{path}/labels"),
            spark.read.parquet(f"{path}/likelihood"),
        )


def fit(rows: DataFrame, term_rows: DataFrame, id_col: str, smoothing: float = 1.0,
        classes: tuple[str, ...] = ()) -> TopicModel:
    """Fit on labelled rows (id, label) and the documents' normalized terms: one row each, or counted with a column tf.

    A document may carry several labels (one row each). Rows whose document has no
    term are left out. IDF counts the distinct documents of the training rows. ``classes``
    are part of the model even where no row has them.
    """
    tf = term_rows if "tf" in term_rows.columns else tx.term_frequencies(term_rows, id_col)
    # every count carries its document's labels, so that documents and their terms meet once; a reliable
    # checkpoint computes the counts once and cuts the lineage back to the raw documents
    labels_of = rows.groupBy(id_col).agg(F.collect_list("label").alias("labels"))
    tf = tf.join(labels_of, id_col).checkpoint()
    idf = tx.idf_table(tf, id_col).checkpoint()
    docs = tf.where(F.col("term").isNotNull()).select(id_col, "labels").distinct()
    per_label = docs.select(F.explode("labels").alias("label")).groupBy("label").agg(F.count(F.lit(1)).alias("n_c"))
    n_c = {r["label"]: r["n_c"] for r in per_label.collect()}
    label_names = sorted({*n_c, *classes})
    total, n_classes = sum(n_c.values()), len(label_names)
    labels = rows.sparkSession.createDataFrame(
        [(name, i, n_c.get(name, 0)) for i, name in enumerate(label_names)], "label string, label_index int, n_c bigint"
    ).select("label", "label_index", F.ln((F.col("n_c") + smoothing) / F.lit(total + n_classes * smoothing)).alias("log_prior"))
    # a term has one IDF, so the sum of its weights over a class is the weight of its summed counts
    class_tf = tf.select(F.explode("labels").alias("label"), "term", "tf").groupBy("label", "term").agg(F.sum("tf").alias("tf"))
    w_ct = tx.tfidf(class_tf, idf, "label").select("label", "term", F.col("weight").alias("w_ct"))
    vocab = idf.select("term").where(F.col("term").isNotNull())
    v = vocab.count()
    grid = vocab.select("term", F.explode(F.lit(label_names)).alias("label"))
    full = grid.join(w_ct, ["label", "term"], "left").fillna(0.0, ["w_ct"])
    w_c = w_ct.groupBy("label").agg(F.sum("w_ct").alias("w_c"))
    likelihood = full.join(w_c, "label", "left").fillna(0.0, ["w_c"]).select(
        "label", "term", F.ln((F.col("w_ct") + smoothing) / (F.col("w_c") + v * smoothing)).alias("log_likelihood")
    )
    return TopicModel(idf, labels, likelihood)


def likeliest_class(model: TopicModel) -> str:
    """The class of a document without terms: the priors alone decide, ties to the lower index."""
    return model.labels.orderBy(F.desc("log_prior"), "label_index").first()["label"]


def predict(model: TopicModel, term_rows: DataFrame, id_col: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """id, prediction and the document's columns ``keep`` for every document with at least one term; the best log posterior wins, ties to the lower index.

    A document whose terms are all outside the vocabulary is decided by the priors. Every
    term has one row of weights, a column per class, which is added for each occurrence.
    """
    classes = [(r["label"], r["label_index"], r["log_prior"]) for r in model.labels.collect()]
    weights = model.likelihood.join(model.idf.select("term", "idf"), "term").groupBy("term").agg(*[
        F.sum(F.when(F.col("label") == name, F.col("idf") * F.col("log_likelihood"))).alias(f"_w{i}") for name, i, _ in classes])
    if model.likelihood.count() <= MOST_SENT:
        weights = F.broadcast(weights)
    sums = term_rows.select(id_col, "term", *keep).join(weights, "term", "left").groupBy(id_col).agg(*[
        F.coalesce(F.sum(f"_w{i}"), F.lit(0.0)).alias(f"_s{i}") for _, i, _ in classes], *[F.any_value(c).alias(c) for c in keep])
    best = F.array_max(F.array(*[
        F.struct((F.lit(prior) + F.col(f"_s{i}")).alias("score"), F.lit(-i).alias("turn"), F.lit(name).alias("label")) for name, i, prior in classes]))
    return sums.select(id_col, best["label"].alias("prediction"), *keep)
