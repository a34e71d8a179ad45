"""Language identification from character trigram counts with multinomial Naive Bayes.

The model is a table of exact trigram counts with one entry per language, so different
trigrams never merge however large the corpus. Scoring joins the trigrams of the texts to
it and adds up one sum per language.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import counted

#: Up to so many weights are sent to every worker; more are joined by a shuffle.
MOST_SENT = 2_000_000


def trigrams(text: Column | str) -> Column:
    """All character trigrams of the lower-cased text, overlaps included; empty below three characters.

    One regular-expression pass with a look-ahead captures every overlapping trigram,
    which stays linear in the text length.
    """
    t = F.lower(F.col(text) if isinstance(text, str) else text)
    return F.coalesce(F.regexp_extract_all(t, F.lit("(?s)(?=(.{3}))"), 1), F.array().cast("array<string>"))


def fit_language_model(labelled: DataFrame, path: str, text: str = "text") -> None:
    """Count the trigrams of rows with text and lang; saves (gram, counts by language) and (lang, n_texts) below ``path``."""
    counts = labelled.select("lang", F.explode(trigrams(text)).alias("gram")).groupBy("gram", "lang").agg(
        F.count(F.lit(1)).alias("n"))
    counts.groupBy("gram").agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("counts")).write.mode(
        "overwrite").parquet(f"{path}/grams")
    labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n_texts")).write.mode("overwrite").parquet(f"{path}/languages")


def predict_language(spark: SparkSession, path: str, docs: DataFrame, id_col: str, text: str = "text") -> DataFrame:
    """docs (one row per ``id_col``) with a ``prediction`` column naming the language.

    Trigrams that the model has not seen are left out; texts without any known one go to
    the most frequent language. Ties go to the first language in order.
    """
    grams = spark.read.parquet(f"{path}/grams")
    n_texts = {r["lang"]: r["n_texts"] for r in spark.read.parquet(f"{path}/languages").collect()}
    langs = sorted(n_texts)
    if not langs:
        return docs.withColumn("prediction", F.lit(None).cast("string"))
    known = [F.coalesce(F.try_element_at("counts", F.lit(x)), F.lit(0)) for x in langs]
    totals = grams.agg(F.count(F.lit(1)), *[F.sum(k) for k in known]).first()
    weights = grams.select("gram", *[
        F.ln((k + 1) / F.lit(float((totals[i + 1] or 0) + totals[0]))).alias(f"_w{i}") for i, k in enumerate(known)])
    if totals[0] * len(langs) <= MOST_SENT:
        weights = F.broadcast(weights)
    tf = docs.select(id_col, F.explode(counted(trigrams(text))).alias("t")).select(id_col, F.col("t.item").alias("gram"), "t.n")
    scores = tf.join(weights, "gram").groupBy(id_col).agg(*[F.sum(F.col("n") * F.col(f"_w{i}")).alias(f"_s{i}") for i in range(len(langs))])
    best = F.array_max(F.array(*[
        F.struct(
            (F.ln(F.lit(float(n_texts[x]))) + F.coalesce(F.col(f"_s{i}"), F.lit(0.0))).alias("score"),
            F.lit(-i).alias("turn"), F.lit(x).alias("lang"),
        ) for i, x in enumerate(langs)
    ]))
    return docs.join(scores, id_col, "left").withColumn("prediction", best["lang"]).drop(*[f"_s{i}" for i in range(len(langs))])
