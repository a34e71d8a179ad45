"""Jobs over the post stream: clean ingestion, sliding-window word counts and trends, training
capture by hashtag, tagged-post capture, and streaming topic ratings.

Redeliveries share a post_id and are dropped by keyed streaming state, whatever their
delay. Windowed counts are kept as per-slot partials appended per batch,
so late posts only add partials and no per-window state is held; windows are sums of
three slots.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import text as tf
from ..operators import bayes as nb
from ..operators import hashed
from ..session import run_folder
from ..sources.tables import SCHEMAS, read_stream
from ..streaming import runner
from . import topics as tp
from .posts import distinct_posts

POST_COLUMNS = ["post_id", "user_id", "ts", "lang", "text", "hashtags", "is_repost", "is_reply", "has_link", "has_image"]
WINDOW, SLIDE = "6 seconds", "2 seconds"
COUNT_SCHEMA = T.StructType([
    T.StructField("stretch", T.LongType()),
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("word", T.StringType()), T.StructField("n", T.LongType()),
])


def _posts(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    return read_stream(spark, base_dir, "posts", max_files_per_trigger)


def ingest_posts(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """One clean row per post from the stream; posts without usable text go to a quarantine with a reason."""
    out = run_folder(spark, "ingest_posts", out_dir)
    runner.use_rocksdb_state(spark)
    posts = _posts(spark, base_dir, max_files_per_trigger).dropDuplicates(["post_id"]).select(
        *[F.coalesce("hashtags", F.array().cast("array<string>")).alias("hashtags") if c == "hashtags" else F.col(c)
          for c in POST_COLUMNS]
    ).withColumn(
        "reason", F.when(F.col("text").isNull(), "null text").when(tf.is_blank("text"), "blank text")
    )

    def on_batch(df: DataFrame, batch_id: int) -> None:
        df.persist()
        runner.write_batch(df.where("reason IS NULL").drop("reason"), f"{out}/posts", batch_id)
        runner.write_batch(df.where("reason IS NOT NULL"), f"{out}/quarantine", batch_id)
        df.unpersist()

    runner.run_to_end(posts, f"{out}/_checkpoint", on_batch)
    schema = T.StructType([f for f in SCHEMAS["posts"].fields])
    return runner.read_batches(spark, f"{out}/posts", schema)


INGEST_POSTS_SQL = """
SELECT post_id, user_id, ts, lang, text, coalesce(hashtags, []) AS hashtags, is_repost, is_reply, has_link, has_image
FROM (SELECT DISTINCT ON (post_id) * FROM posts)
WHERE text IS NOT NULL AND regexp_matches(text, '[^\\s\\x{0B}\\x{1C}-\\x{1F}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]')
"""


SLOT_SECONDS = 2
SLOTS_PER_WINDOW = 3
LATE_SECONDS = 36 * 3600
#: Windows of this many consecutive starts are summed in one task, which gets about so many counts.
STRETCH = 300
ROWS_PER_TASK = 500_000
#: Posts whose words a task counts.
POSTS_PER_TASK = 10_000
PARTIAL_SCHEMA = T.StructType([
    T.StructField("slot", T.LongType()), T.StructField("word", T.StringType()), T.StructField("n", T.LongType()),
    T.StructField("day", T.LongType()),
])


def slot_partials(posts: DataFrame) -> DataFrame:
    """slot, word, n, day: token counts per 2-second slot of a batch of posts.

    Sliding windows are sums of three consecutive slots, so partial counts never need
    to be kept per window: late posts just add partials for their own slots. Posts travel
    before they are split, each task getting one stretch of time with its share of the posts:
    few files, and a task only holds the words of so many posts.
    """
    slot = F.floor(F.unix_micros("ts") / (SLOT_SECONDS * 1_000_000)).cast("bigint")
    by_time = posts.select(slot.alias("slot"), "text").repartitionByRange(posts.count() // POSTS_PER_TASK + 1, "slot")
    return by_time.select("slot", F.explode(tf.space_tokens("text")).alias("word")).groupBy("slot", "word").agg(
        F.count(F.lit(1)).alias("n")
    ).select("slot", "word", "n", F.floor(F.col("slot") * SLOT_SECONDS / 86400).cast("bigint").alias("day"))


def windows_from_partials(partials: DataFrame) -> DataFrame:
    """stretch, window_start, window_end, word, n: each slot's counts added to the three windows that hold it.

    Counts travel once, to the task of their ten-minute stretch of time (those at its border
    to two), and are added to their windows there. In order of time, the first slot of a word
    in a window has the window's other counts ahead of it, so a task sorts its counts and
    never holds its windows.
    """
    def stretch(window: Column) -> Column:
        return F.floor(window / STRETCH).cast("bigint")

    first = F.col("slot") - (SLOTS_PER_WINDOW - 1)
    dealt = partials.select("slot", "word", "n", F.explode(F.array_distinct(F.array(stretch(first), stretch(F.col("slot"))))).alias("stretch"))
    dealt = dealt.repartition(partials.count() // ROWS_PER_TASK + 1, "stretch")
    by_word = Window.partitionBy("stretch", "word").orderBy("slot")
    # the windows that start at the slot, one slot earlier and so on reach ever less far ahead
    sums = F.array(*[F.sum("n").over(by_word.rangeBetween(0, ahead)) for ahead in reversed(range(SLOTS_PER_WINDOW))])
    w = dealt.select("stretch", "slot", "word", F.lag("slot").over(by_word).alias("before"), sums.alias("sums")).select(
        "stretch", "slot", "word", "before", F.posexplode("sums").alias("back", "n")
    ).withColumn("w", F.col("slot") - F.col("back")).where(
        (stretch(F.col("w")) == F.col("stretch")) & (F.col("before").isNull() | (F.col("w") > F.col("before"))))
    start = F.timestamp_seconds(F.col("w") * SLOT_SECONDS)
    return w.select(
        "stretch", start.alias("window_start"), (start + F.make_interval(secs=F.lit(SLOT_SECONDS * SLOTS_PER_WINDOW))).alias("window_end"),
        "word", F.col("n").cast("bigint").alias("n"),
    )


def _read_partials(spark: SparkSession, out: str, lo_slot: int | None = None, hi_slot: int | None = None) -> DataFrame:
    p = runner.read_batches(spark, f"{out}/partials", PARTIAL_SCHEMA)
    if lo_slot is not None:
        # the day partitions let the reader skip folders outside the range
        p = p.where((F.col("day") >= lo_slot * SLOT_SECONDS // 86400) & (F.col("slot") >= lo_slot))
    if hi_slot is not None:
        p = p.where((F.col("day") <= hi_slot * SLOT_SECONDS // 86400) & (F.col("slot") <= hi_slot))
    return p


def _progress(spark: SparkSession, out: str, before: int | None = None) -> int | None:
    """The largest slot seen by the batches before ``before``, or by all.

    Every batch notes what it and its predecessors have seen, so a batch reads one note.
    """
    if before == 0:
        return None
    if before is None:
        schema = T.StructType([T.StructField("hi", T.LongType())])
        return runner.read_batches(spark, f"{out}/progress", schema).agg(F.max("hi")).first()[0]
    return spark.read.schema("hi bigint").parquet(runner.batch_path(f"{out}/progress", before - 1)).first()[0]


def _closing(hi: int | None) -> int | None:
    """Last window start (in slots) whose window can no longer change once posts up to slot ``hi`` are seen."""
    if hi is None:
        return None
    mark = hi - LATE_SECONDS // SLOT_SECONDS  # watermark, in slots
    return mark - SLOTS_PER_WINDOW  # windows ending at or before the watermark


def run_window_stream(spark: SparkSession, base_dir: str, out: str, k: int | None,
                      max_files_per_trigger: int | None) -> None:
    """Stream posts into slot partials; with ``k``, also publish the top ``k`` of every window that closes.

    Posts that miss a published window are then recorded below ``late``.
    """
    runner.use_rocksdb_state(spark)
    posts = _posts(spark, base_dir, max_files_per_trigger).dropDuplicates(["post_id"])

    def on_batch(df: DataFrame, batch_id: int) -> None:
        df.persist()
        count_batch(df, batch_id)
        df.unpersist()

    def count_batch(df: DataFrame, batch_id: int) -> None:
        runner.write_batch_partitioned(slot_partials(df), f"{out}/partials", batch_id, "day")
        prev_hi = _progress(spark, out, batch_id)
        seen = spark.read.schema(PARTIAL_SCHEMA).parquet(runner.batch_path(f"{out}/partials", batch_id)).agg(
            F.max("slot")
        ).first()[0]
        hi = max(x for x in (prev_hi, seen) if x is not None) if (prev_hi is not None or seen is not None) else None
        spark.createDataFrame([(hi,)], "hi bigint").write.mode("overwrite").parquet(runner.batch_path(f"{out}/progress", batch_id))
        if k is None:
            return
        lo_w, hi_w = _closing(prev_hi), _closing(hi)
        if lo_w is not None:
            closed = F.timestamp_seconds(F.lit((lo_w + SLOTS_PER_WINDOW) * SLOT_SECONDS))
            runner.write_batch(df.where(F.col("ts") < closed), f"{out}/late", batch_id)
        if hi_w is None or (lo_w is not None and hi_w <= lo_w):
            ranked = spark.createDataFrame([], rank_windows(spark.createDataFrame([], COUNT_SCHEMA), k).schema)
        else:
            first = None if lo_w is None else lo_w + 1
            p = _read_partials(spark, out, None if first is None else first, hi_w + SLOTS_PER_WINDOW - 1)
            w = windows_from_partials(p)
            slot_of = F.floor(F.unix_seconds("window_start") / SLOT_SECONDS)
            w = w.where(slot_of <= hi_w)
            if first is not None:
                w = w.where(slot_of >= first)
            ranked = rank_windows(w, k)
        runner.write_batch(ranked, f"{out}/published", batch_id)

    runner.run_to_end(posts, f"{out}/_checkpoint", on_batch)


def windowed_word_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Token counts per sliding 6-second window (every 2 seconds) over the post stream.

    The stream appends per-slot partial counts; the windows are summed from them, so a
    post lands in its windows however late it is, and no window state is kept.
    """
    out = run_folder(spark, "windowed_word_counts", out_dir)
    run_window_stream(spark, base_dir, out, None, max_files_per_trigger)
    windows_from_partials(_read_partials(spark, out)).drop("stretch").write.mode("overwrite").option("compression", "zstd").parquet(f"{out}/counts")
    return spark.read.parquet(f"{out}/counts")


WINDOWED_WORD_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT ON (post_id) post_id, ts, text FROM posts WHERE text IS NOT NULL),
t AS (SELECT ts, unnest(string_split(text, ' ')) AS word FROM p),
w AS (SELECT word, to_timestamp((floor(epoch(ts) / 2) * 2 - k * 2)::DOUBLE)::TIMESTAMP AS ws FROM t, range(3) r(k) WHERE word <> '')
SELECT ws AS window_start, ws + INTERVAL 6 SECOND AS window_end, word, count(*) AS n FROM w GROUP BY ws, word
"""


def rank_windows(counts: DataFrame, k: int = 20) -> DataFrame:
    """Per window, the ``k`` most frequent words (ties by word) with the window's distinct word count."""
    by_window = Window.partitionBy("stretch", "window_start")
    ranked = counts.withColumn("distinct_words", F.count(F.lit(1)).over(by_window)).withColumn(
        "rank", F.row_number().over(by_window.orderBy(F.desc("n"), F.asc("word"))).cast("int")
    )
    return ranked.where(F.col("rank") <= k).select("window_start", "window_end", "rank", "word", "n", "distinct_words")


def trending_words(spark: SparkSession, base_dir: str, k: int = 20, out_dir: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Top ``k`` words and the distinct word count of each sliding window, published once per closed window.

    A window closes when the newest post seen is more than 36 hours past its end; each
    batch publishes the windows it closed. Windows still open when the table is drained
    are ranked from the partials at the end. Posts that come after one of their windows
    was published don't change it; they are kept in the folder ``late`` of the output.
    """
    out = run_folder(spark, "trending_words", out_dir)
    run_window_stream(spark, base_dir, out, k, max_files_per_trigger)
    schema = rank_windows(spark.createDataFrame([], COUNT_SCHEMA), k).schema
    published = runner.read_batches(spark, f"{out}/published", schema)
    last = _closing(_progress(spark, out))
    rest = windows_from_partials(_read_partials(spark, out, None if last is None else last + 1))
    if last is not None:
        rest = rest.where(F.floor(F.unix_seconds("window_start") / SLOT_SECONDS) > last)
    published.unionByName(rank_windows(rest, k)).write.mode("overwrite").parquet(f"{out}/trending")
    return spark.read.parquet(f"{out}/trending")


TRENDING_WORDS_SQL = f"""
WITH c AS ({WINDOWED_WORD_COUNTS_SQL})
SELECT window_start, window_end,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, word COLLATE "C") AS INTEGER) AS rank, word, n,
       count(*) OVER (PARTITION BY window_start) AS distinct_words
FROM c QUALIFY rank <= 20
"""


def hashtag_training_capture(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Route post texts into food, sport and other folders by hashtag, with an exactly-once file sink."""
    out = run_folder(spark, "hashtag_training_capture", out_dir)
    runner.use_rocksdb_state(spark)
    posts = _posts(spark, base_dir, max_files_per_trigger).dropDuplicates(["post_id"]).where(tp.usable_text())
    runner.run_file_sink(tp.hashtag_labels(posts), f"{out}/corpus", f"{out}/_checkpoint", partition_by=["label"])
    return tp.topic_rows_from_folders(spark, f"{out}/corpus")


HASHTAG_TRAINING_CAPTURE_SQL = f"WITH {tp._HASHTAG_ROWS_SQL} SELECT label, post_id, text FROM rows JOIN p USING (post_id)"


def tagged_post_capture(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Store the posts with at least one hashtag; a later run with the same checkpoint adds only new rows."""
    out = run_folder(spark, "tagged_post_capture", out_dir)
    runner.use_rocksdb_state(spark)
    posts = _posts(spark, base_dir, max_files_per_trigger).dropDuplicates(["post_id"]).where(F.size("hashtags") > 0)
    runner.run_file_sink(posts.select("post_id", "user_id", "ts", "text", "hashtags"), f"{out}/posts", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/posts")


TAGGED_POST_CAPTURE_SQL = """
SELECT post_id, user_id, ts, text, hashtags FROM (SELECT DISTINCT ON (post_id) * FROM posts) WHERE len(hashtags) > 0
"""


def score_tagged_posts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit food/sport/other on the captured training folders and score the captured tagged posts."""
    out = run_folder(spark, "score_tagged_posts", out_dir)
    rows = hashtag_training_capture(spark, base_dir, f"{out}/training")
    captured = tagged_post_capture(spark, base_dir, f"{out}/captured")
    model = tp.fit_topic_model(rows.select("post_id", "label"), rows.select("post_id", "text").distinct())
    model.save(f"{out}/model")
    model = nb.TopicModel.load(spark, f"{out}/model")
    tp.classify(model, captured.where(F.col("text").isNotNull())).write.mode("overwrite").parquet(f"{out}/scored")
    return spark.read.parquet(f"{out}/scored")


def classify_post_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Score every streamed post with the saved topic model and append its rating row (author, topic, sentiment)."""
    out = run_folder(spark, "classify_post_stream", out_dir)
    model = tp.corpus_model(spark, base_dir, f"{out}/model")
    runner.use_rocksdb_state(spark)
    posts = _posts(spark, base_dir, max_files_per_trigger).dropDuplicates(["post_id"])

    def on_batch(df: DataFrame, batch_id: int) -> None:
        # topics, sentiment and authors each read the batch; persisting it deduplicates once
        df = df.persist()
        ratings = tp.post_ratings(model, df).select("post_id", "user_id", "topic", "rating", "ts")
        runner.write_batch(ratings, f"{out}/ratings", batch_id)
        df.unpersist()

    runner.run_to_end(posts, f"{out}/_checkpoint", on_batch)
    schema = T.StructType([
        T.StructField("post_id", T.LongType()), T.StructField("user_id", T.LongType()),
        T.StructField("topic", T.StringType()), T.StructField("rating", T.DoubleType()), T.StructField("ts", T.LongType()),
    ])
    return runner.read_batches(spark, f"{out}/ratings", schema)




def _with_tags(posts: DataFrame) -> DataFrame:
    """post_id, tags (distinct, lower-cased) and features of the text without its own tags; posts without terms are left out."""
    tags = F.array_distinct(F.transform(F.filter("hashtags", lambda t: t.isNotNull()), F.lower))
    text = F.regexp_replace("text", r"#[\p{L}\p{N}_]*", "")
    return posts.select("post_id", F.coalesce(tags, F.array().cast("array<string>")).alias("tags"), hashed.hashed_terms(text).alias("features")).where(
        F.size("features") > 0)


def suggest_hashtags(spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Learn from tagged posts which hashtag fits a text, and suggest one for each other post of the stream.

    Tagged posts whose id ends in 8 or 9 are not learnt from. They are scored as well, and a
    report tells how often they have the suggested tag, and how often the most common one.
    """
    out = run_folder(spark, "suggest_hashtags", out_dir)
    learnt = (F.size("tags") > 0) & (F.pmod(F.col("post_id"), F.lit(10)) <= 7)
    rows = _with_tags(distinct_posts(spark, base_dir)).where(learnt).select(F.explode("tags").alias("label"), "features").checkpoint()
    model = hashed.fit(rows, f"{out}/model")
    runner.use_rocksdb_state(spark)
    todo = _with_tags(_posts(spark, base_dir, max_files_per_trigger).dropDuplicates(["post_id"])).where(~learnt)
    runner.run_file_sink(model.predict(todo), f"{out}/scored", f"{out}/_checkpoint")
    scored = spark.read.parquet(f"{out}/scored")
    common = model.labels[int(model.priors.argmax())]
    shares = scored.where(F.size("tags") > 0).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.array_contains("tags", F.col("prediction")).cast("int")).alias("suggested"),
        F.avg(F.array_contains("tags", common).cast("int")).alias("most_common")).first().asDict()
    spark.createDataFrame([(json.dumps(shares),)], "report string").write.mode("overwrite").text(f"{out}/report")
    return scored.select("post_id", (F.size("tags") > 0).alias("has_tags"), F.col("prediction").alias("suggested_tag"))
