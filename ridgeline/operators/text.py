"""Token counts, normalized terms, TF-IDF, sentences and lexicon sentiment over text tables.

All operators take a DataFrame with an id column and a text column and return
long tables (one row per id and token or term), which keeps every step a plain
shuffle-and-aggregate that Spark pre-aggregates map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text as tx


def distinct_by(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key; used where rows with equal keys are copies of one record."""
    return df.dropDuplicates([key] if isinstance(key, str) else key)


def spread_by(df: DataFrame, key: str, rows_per_task: int) -> DataFrame:
    """``df`` dealt by ``key`` over so many tasks that each gets about ``rows_per_task`` rows.

    A table too small to occupy all cores that way stays as it is.
    """
    tasks = df.count() // rows_per_task + 1
    return df.repartition(tasks, key) if tasks > df.sparkSession.sparkContext.defaultParallelism else df


def count_tokens(df: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences of every space-separated token: columns word, n.

    Case, punctuation and Unicode are kept as they are; empty tokens are dropped.
    """
    return (
        df.select(F.explode(tx.space_tokens(text)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_k(counts: DataFrame, k: int = 20, value: str = "n", key: str = "word") -> DataFrame:
    """The ``k`` rows with the highest ``value``, ties by ``key``, ranked from 1.

    Runs as a take-ordered (each task keeps its best ``k``), so only ``k`` rows per task move.
    """
    best = counts.orderBy(F.desc(value), F.asc(key)).limit(k)
    order = Window.orderBy(F.desc(value), F.asc(key))
    return best.select(F.row_number().over(order).cast("int").alias("rank"), key, value)


def terms(df: DataFrame, id_col: str, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Normalized terms: id, pos (index among all letter tokens), term, and the columns ``keep`` of the text's row.

    Tokens are maximal runs of Unicode letters, lower-cased; a term has more than two
    characters and is not a stop word.
    """
    return (
        df.where(F.col(text).isNotNull())
        .select(id_col, *keep, F.posexplode(tx.letter_tokens(text)).alias("pos", "term"))
        .where((F.length("term") > 2) & ~F.col("term").isin(tx.STOP_WORDS))
        .select(id_col, F.col("pos").cast("int").alias("pos"), "term", *keep)
    )


def term_frequencies(term_rows: DataFrame, id_col: str) -> DataFrame:
    """Raw term counts per document: id, term, tf."""
    return term_rows.groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf"))


def term_counts(df: DataFrame, id_col: str, text: str = "text") -> DataFrame:
    """Normalized terms of texts with one row per id, counted within the row: id, term, tf."""
    return df.select(id_col, F.explode(tx.counted(tx.normalized_terms(text))).alias("t")).select(
        id_col, F.col("t.item").alias("term"), F.col("t.n").alias("tf"))


def document_frequencies(tf: DataFrame, id_col: str) -> DataFrame:
    """Documents holding each term: term, df."""
    return tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def idf_table(tf: DataFrame, id_col: str) -> DataFrame:
    """Inverse document frequency of every term: term, df, n_docs, idf = ln((N + 1) / (df + 1))."""
    n_docs = tf.select(F.count_distinct(id_col)).scalar()
    return document_frequencies(tf, id_col).select(
        "term", "df", n_docs.alias("n_docs"), F.ln((n_docs + 1) / (F.col("df") + 1)).alias("idf")
    )


def tfidf(tf: DataFrame, idf: DataFrame, id_col: str) -> DataFrame:
    """Weights tf * idf: id, term, tf, df, weight. Terms missing from ``idf`` are dropped."""
    return tf.join(idf, "term").select(
        id_col, "term", "tf", "df", (F.col("tf") * F.col("idf")).alias("weight")
    )


def top_terms_per_doc(weights: DataFrame, id_col: str, k: int = 10) -> DataFrame:
    """The ``k`` heaviest terms of each document, ranked from 1, ties by term."""
    w = Window.partitionBy(id_col).orderBy(F.desc("weight"), F.asc("term"))
    return (
        weights.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(id_col, "rank", "term", "weight")
    )


def longest_sentence(df: DataFrame, id_col: str, text: str = "text", separators: str = ".!?\n") -> DataFrame:
    """Longest sentence of each text by code points; the earliest wins a tie.

    Columns: id, sentence, position (among non-empty pieces), length.
    """
    best = tx.longest_piece(tx.sentences(text, separators))
    return (
        df.where(F.col(text).isNotNull())
        .select(id_col, best.alias("b"))
        .where(F.col("b").isNotNull())
        .select(id_col, "b.sentence", "b.position", "b.length")
    )


def sentiment(df: DataFrame, id_col: str, text: str = "text") -> DataFrame:
    """Lexicon sentiment of each text's longest sentence.

    Columns: id, score (positive minus negative words), sentiment_class (0-4), sentiment.
    """
    s = longest_sentence(df, id_col, text)
    score = tx.lexicon_score(tx.letter_tokens("sentence"))
    return s.select(id_col, score.alias("score")).select(
        id_col,
        "score",
        tx.sentiment_class(F.col("score")).alias("sentiment_class"),
        tx.sentiment_name(tx.sentiment_class(F.col("score"))).alias("sentiment"),
    )


def approx_distinct_terms_by_day(term_rows: DataFrame, day: str = "day", rsd: float = 0.01) -> DataFrame:
    """Estimated distinct terms per day from mergeable HyperLogLog++ sketches: day, distinct_terms."""
    return term_rows.groupBy(day).agg(
        F.approx_count_distinct("term", rsd).cast("double").alias("distinct_terms")
    )


def heavy_hitters(uses: DataFrame, group: str, item: str, share: float = 0.01) -> DataFrame:
    """Items making up at least ``share`` of their group's uses: group, item, uses.

    Counts are exact and pre-aggregated map-side; the per-group totals are a small
    aggregate joined back (broadcast by adaptive execution when it is small).
    """
    counts = uses.groupBy(group, item).agg(F.count(F.lit(1)).alias("uses"))
    totals = counts.groupBy(group).agg(F.sum("uses").alias("total"))
    return (
        counts.join(totals, group)
        .where(F.col("uses") >= F.col("total") * F.lit(share))
        .select(group, item, "uses")
    )
