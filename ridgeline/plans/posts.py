"""Jobs over the social post table: token counts, terms, TF-IDF, sentences and sentiment.

Each job takes ``(spark, base_dir)``, reads the tables it needs below ``base_dir``
and returns its result as a DataFrame. Posts delivered twice (same post_id) are
copies of one post, so every job first keeps one row per post_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import STOP_WORDS
from ..operators import text as tx
from ..session import run_folder
from ..sources.tables import read_table


#: Posts that one task handles; what is summed per post stays in that task.
POSTS_PER_TASK = 50_000


def distinct_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per post_id of the post table; more posts make more tasks, not larger ones."""
    return tx.distinct_by(tx.spread_by(read_table(spark, base_dir, "posts"), "post_id", POSTS_PER_TASK), "post_id")


def word_count(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Occurrences of every space-separated token over all posts, written as a Parquet table."""
    posts = distinct_posts(spark, base_dir).select("text")
    out = run_folder(spark, "word_count", out_dir)
    tx.count_tokens(posts).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


WORD_COUNT_SQL = """
WITH p AS (SELECT DISTINCT post_id, text FROM posts WHERE text IS NOT NULL),
t AS (SELECT unnest(string_split(text, ' ')) AS word FROM p)
SELECT word, count(*) AS n FROM t WHERE word <> '' GROUP BY word
"""


def top_words(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent space-separated tokens over all posts, ranked from 1."""
    posts = distinct_posts(spark, base_dir).select("text")
    return tx.top_k(tx.count_tokens(posts), k)


TOP_WORDS_SQL = """
WITH p AS (SELECT DISTINCT post_id, text FROM posts WHERE text IS NOT NULL),
t AS (SELECT unnest(string_split(text, ' ')) AS word FROM p),
c AS (SELECT word, count(*) AS n FROM t WHERE word <> '' GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM c QUALIFY rank <= 20
"""


def normalized_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per post, its normalized terms with their token positions."""
    return tx.terms(distinct_posts(spark, base_dir), "post_id")


# DuckDB list of the stop words, for the SQL statements of the same results below.
_STOP = "[" + ",".join(f"'{w}'" for w in STOP_WORDS) + "]"

NORMALIZED_TERMS_SQL = f"""
WITH p AS (SELECT DISTINCT post_id, text FROM posts WHERE text IS NOT NULL),
t AS (SELECT post_id, regexp_extract_all(text, '\\p{{L}}+') AS toks FROM p),
u AS (SELECT post_id, unnest(range(len(toks))) AS pos, lower(unnest(toks)) AS term FROM t)
SELECT post_id, CAST(pos AS INTEGER) AS pos, term FROM u
WHERE length(term) > 2 AND NOT list_contains({_STOP}, term)
"""


def tfidf_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """TF-IDF weight of every term in every post over the whole post corpus."""
    tf = tx.term_counts(distinct_posts(spark, base_dir), "post_id")
    return tx.tfidf(tf, tx.idf_table(tf, "post_id"), "post_id")


TFIDF_WEIGHTS_SQL = f"""
WITH nt AS ({NORMALIZED_TERMS_SQL}),
tf AS (SELECT post_id, term, count(*) AS tf FROM nt GROUP BY post_id, term),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(DISTINCT post_id) AS n FROM tf)
SELECT post_id, term, tf, df, tf * ln((n.n + 1.0) / (df + 1.0)) AS weight
FROM tf JOIN df USING (term), n
"""


def longest_sentence(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each post, its longest sentence by code points; the earliest wins a tie."""
    return tx.longest_sentence(distinct_posts(spark, base_dir), "post_id")


def post_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentiment class 0-4 of each post from its longest sentence and the word lexicon."""
    return tx.sentiment(distinct_posts(spark, base_dir), "post_id")


def distinct_terms_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct normalized terms per UTC day of the posts."""
    posts = distinct_posts(spark, base_dir).select("post_id", "text", F.to_date("ts").alias("day"))
    rows = tx.terms(posts, "post_id").join(posts.select("post_id", "day"), "post_id")
    return tx.approx_distinct_terms_by_day(rows)


DISTINCT_TERMS_PER_DAY_SQL = f"""
WITH nt AS ({NORMALIZED_TERMS_SQL}),
d AS (SELECT DISTINCT post_id, CAST(ts AS DATE) AS day FROM posts)
SELECT day, CAST(count(DISTINCT term) AS DOUBLE) AS distinct_terms FROM nt JOIN d USING (post_id) GROUP BY day
"""


def daily_hashtag_heavy_hitters(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Per UTC day, the lower-cased hashtags making up at least ``share`` of that day's uses."""
    uses = distinct_posts(spark, base_dir).select(
        F.to_date("ts").alias("day"), F.explode("hashtags").alias("tag")
    ).select("day", F.lower("tag").alias("tag"))
    return tx.heavy_hitters(uses, "day", "tag", share)


DAILY_HASHTAG_HEAVY_HITTERS_SQL = """
WITH p AS (SELECT DISTINCT ON (post_id) post_id, ts, hashtags FROM posts),
u AS (SELECT CAST(ts AS DATE) AS day, lower(unnest(hashtags)) AS tag FROM p),
c AS (SELECT day, tag, count(*) AS uses FROM u GROUP BY day, tag)
SELECT day, tag, uses FROM c
WHERE uses >= 0.01 * (SELECT sum(uses) FROM c c2 WHERE c2.day = c.day)
"""


def hashtag_sentiment_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts, mean sentiment class and positive and negative posts of each lower-cased hashtag per UTC day."""
    return hashtag_sentiment(distinct_posts(spark, base_dir))


def hashtag_sentiment(posts: DataFrame) -> DataFrame:
    """Sentiment per day and hashtag of posts (ts, text, hashtags); a tag counts once per post."""
    tags = F.array_distinct(F.transform(F.array_compact("hashtags"), F.lower))
    tagged = posts.select(F.struct(F.to_date("ts").alias("day"), tags.alias("tags")).alias("post"), "text")
    classes = tx.sentiment(tagged.where(F.size("post.tags") > 0), "post").where("sentiment_class IS NOT NULL")
    return classes.select("post.day", F.explode("post.tags").alias("tag"), "sentiment_class").groupBy("day", "tag").agg(
        F.count(F.lit(1)).alias("n_posts"), F.avg("sentiment_class").alias("mean_class"),
        F.count_if(F.col("sentiment_class") >= 3).alias("n_positive"),
        F.count_if(F.col("sentiment_class") <= 1).alias("n_negative"))
