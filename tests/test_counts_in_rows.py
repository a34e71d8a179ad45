"""Terms counted within their row, ratings from one pass over posts, and windows summed by stretches of time."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from ridgeline.functions.text import counted, text_sentiment
from ridgeline.operators import text as tx
from ridgeline.plans import post_stream as P
from ridgeline.plans import posts


def test_items_are_counted_within_their_row(spark):
    rng = random.Random(9)
    rows = [(i, [rng.choice("abcdé") for _ in range(i)]) for i in range(12)] + [(90, None), (91, [])]
    got = spark.createDataFrame(rows, "id int, items array<string>").select("id", counted(F.col("items")).alias("n")).collect()
    assert {r.id: [tuple(x) for x in r.n or []] for r in got} == {i: sorted(Counter(items or []).items()) for i, items in rows}


def test_term_counts_need_no_shuffle_and_equal_counted_terms(spark):
    df = spark.createDataFrame([(1, "Cake and cake, CAKE or pie"), (2, None), (3, "of the"), (4, "pie")], "id int, text string")
    got = tx.term_counts(df, "id")
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, tx.term_frequencies(tx.terms(df, "id"), "id").collect())) == [
        (1, "cake", 3), (1, "pie", 1), (4, "pie", 1)]


def test_sentiment_in_the_row_equals_the_table(spark):
    df = spark.createDataFrame([(1, "good. a bad and sad day"), (2, None), (3, " . "), (4, "love it"), (5, "")], "id int, text string")
    table = {r.id: r.sentiment_class for r in tx.sentiment(df, "id").collect()}
    got = {r.id: r.s for r in df.select("id", text_sentiment("text").alias("s")).collect()}
    assert got == {i: table.get(i) for i in range(1, 6)} and got[1] == 0 and got[2] is None


def test_windows_across_stretches_equal_brute_force_and_travel_once(spark):
    rng = random.Random(10)
    slots = [P.STRETCH * k + d for k in (0, 1, 2) for d in (-3, -2, -1, 0, 1, 2)]
    rows = [(s, w, rng.randint(1, 5)) for s in slots for w in "xyz" if rng.random() < 0.7]
    want = Counter()
    for s, w, n in rows:
        for start in (s - 2, s - 1, s):
            want[start, w] += n
    windows = P.windows_from_partials(spark.createDataFrame(rows, "slot long, word string, n long"))
    assert windows._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    got = windows.select((F.unix_seconds("window_start") / 2).cast("int"), "word", "n", (F.col("window_end") - F.col("window_start")).alias("long")).collect()
    assert len(got) == len(want) and {(r[0], r.word): r.n for r in got} == want and {r.long for r in got} == {dt.timedelta(seconds=6)}


def test_windows_add_up_slots_that_several_batches_counted_and_hold_no_table(spark):
    rows = [(5, "x", 1), (5, "x", 2), (6, "x", 4), (9, "x", 8), (5, "y", 16), (None, "x", 32)]
    windows = P.windows_from_partials(spark.createDataFrame(rows, "slot long, word string, n long"))
    assert "Aggregate" not in windows._jdf.queryExecution().executedPlan().toString()
    got = windows.select((F.unix_seconds("window_start") / 2).cast("int"), "word", "n").collect()
    assert sorted(map(tuple, got)) == [
        (3, "x", 3), (3, "y", 16), (4, "x", 7), (4, "y", 16), (5, "x", 7), (5, "y", 16), (6, "x", 4), (7, "x", 8), (8, "x", 8), (9, "x", 8)]


def test_posts_of_a_busy_hour_are_counted_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(P, "POSTS_PER_TASK", 4)
    df = spark.range(40).selectExpr("timestamp_seconds(id div 2 * 2) AS ts", "if(id = 7, null, 'so  so it is') AS text")
    got = P.slot_partials(df).withColumn("task", F.spark_partition_id()).collect()
    assert len({r.task for r in got}) > 4 and {r.day for r in got} == {0}
    assert {(r.slot, r.word): r.n for r in got} == {
        (s, w): n // (2 if s == 3 else 1) for s in range(20) for w, n in (("so", 4), ("it", 2), ("is", 2))}


def test_more_posts_make_more_tasks(spark, tmp_path, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(4 * cores).selectExpr("id AS post_id", "id AS user_id", "concat('text ', id) AS text")
    rows.union(rows).write.parquet(str(tmp_path / "posts.parquet"))
    monkeypatch.setattr(posts, "POSTS_PER_TASK", 2)
    got = posts.distinct_posts(spark, str(tmp_path))
    assert got.rdd.getNumPartitions() == 4 * cores + 1
    assert sorted(r.post_id for r in got.collect()) == list(range(4 * cores))
    monkeypatch.setattr(posts, "POSTS_PER_TASK", 50_000)
    assert posts.distinct_posts(spark, str(tmp_path)).count() == 4 * cores
