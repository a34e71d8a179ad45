import math
import tempfile

import pytest
from pyspark.sql import functions as F
from support import assert_matches_sql, rows_of

from ridgeline.operators import bayes as nb
from ridgeline.plans import post_stream as S

STREAM_ORACLES = ["ingest_posts", "windowed_word_counts", "trending_words", "hashtag_training_capture",
                  "tagged_post_capture"]


@pytest.mark.parametrize("name", STREAM_ORACLES)
def test_post_streams_match_sql(spark, medium, name):
    assert_matches_sql(getattr(S, name)(spark, medium), medium, getattr(S, name.upper() + "_SQL"))


def test_window_counts_restart_without_double_counting(spark, medium):
    out = tempfile.mkdtemp(prefix="windows-")
    first = rows_of(S.windowed_word_counts(spark, medium, out_dir=out))
    again = rows_of(S.windowed_word_counts(spark, medium, out_dir=out))
    assert first == again


def test_model_with_repeated_rows_and_missing_ids_texts_and_terms(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "b"), (4, "b"), (None, "b"), (9, "c")], "post_id long, label string")
    terms = spark.createDataFrame([(1, "apple", 2), (2, "apple", 1), (2, "kiwi", 1), (3, None, 1), (None, "plum", 5), (7, "fig", 1)],
                                  "post_id long, term string, tf long")
    model = nb.fit(rows, terms, "post_id")
    # three documents count for the IDF, the one without a usable term for no class; a row that comes twice counts twice
    assert {(r.term, r.df, r.n_docs) for r in model.idf.collect()} == {("apple", 2, 3), ("kiwi", 1, 3), (None, 1, 3)}
    priors = {r.label: (r.label_index, r.log_prior) for r in model.labels.collect()}
    assert priors == {"a": (0, pytest.approx(math.log(3 / 5))), "b": (1, pytest.approx(math.log(2 / 5)))}
    apple, kiwi = math.log(4 / 3), math.log(4 / 2)
    weights = {("a", "apple"): 4 * apple, ("a", "kiwi"): 0.0, ("b", "apple"): apple, ("b", "kiwi"): kiwi}
    total = {"a": 4 * apple, "b": apple + kiwi}
    assert {(r.label, r.term): r.log_likelihood for r in model.likelihood.collect()} == {
        (c, t): pytest.approx(math.log((w + 1) / (total[c] + 2))) for (c, t), w in weights.items()}


def test_windows_close_across_batches_and_publish_once(spark):
    import collections
    import datetime

    base = datetime.datetime(2026, 3, 2, 12, 0, 0)

    def post(pid, secs, text):
        # made-up posts for the test
        return (pid, 1, base + datetime.timedelta(seconds=secs), "en", text, [], False, False, False, False)

    files = [
        [post(1, 0.5, "a b a"), post(2, 3.0, "b c"), post(3, 7.9, "c")],
        [post(4, 40 * 3600, "z"), post(5, 5 * 3600, "a"), post(2, 3.0, "b c")],
        [post(6, 40 * 3600 + 1, "z y"), post(7, 4.5 * 3600 + 3, "late")],
    ]
    folder = tempfile.mkdtemp(prefix="poststream-")
    schema = S.SCHEMAS["posts"]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/posts.parquet")
    got = S.trending_words(spark, folder, max_files_per_trigger=1).collect()
    assert len({(r.window_start, r.rank) for r in got}) == len(got)
    counts = collections.Counter()
    seen = {}
    for rows in files:
        for r in rows:
            seen[r[0]] = r
    for pid, _, ts, _, text, *_ in seen.values():
        slot = int(ts.replace(tzinfo=datetime.timezone.utc).timestamp() // 2)
        for w in (slot - 2, slot - 1, slot):
            for tok in [t for t in text.split(" ") if t]:
                counts[(w, tok)] += 1
    want = collections.defaultdict(dict)
    for (w, tok), n in counts.items():
        want[w][tok] = n
    got_by = collections.defaultdict(dict)
    for r in got:
        w = int(r.window_start.replace(tzinfo=datetime.timezone.utc).timestamp() // 2)
        got_by[w][r.word] = r.n
        assert r.distinct_words == len(want[w])
    assert dict(got_by) == dict(want)


def test_posts_after_the_late_limit_are_counted_or_recorded(spark):
    import datetime

    base = datetime.datetime(2026, 3, 2, 12, 0, 0)
    # made-up posts for the test, one file and batch each; the last is 60 hours late
    folder, out = tempfile.mkdtemp(prefix="poststream-"), tempfile.mkdtemp(prefix="trends-")
    for pid, hours, text in [(1, 60, "new"), (2, 61, "newer"), (3, 0, "late")]:
        row = (pid, 1, base + datetime.timedelta(hours=hours), "en", text, [], False, False, False, False)
        spark.createDataFrame([row], S.SCHEMAS["posts"]).coalesce(1).write.mode("append").parquet(f"{folder}/posts.parquet")
    counts = S.windowed_word_counts(spark, folder, max_files_per_trigger=1).groupBy("word").agg(F.sum("n").alias("n")).collect()
    assert {r.word: r.n for r in counts} == {"new": 3, "newer": 3, "late": 3}
    assert {r.word for r in S.trending_words(spark, folder, out_dir=out, max_files_per_trigger=1).collect()} == {"new", "newer"}
    assert [r.text for r in spark.read.parquet(f"{out}/late").collect()] == ["late"]


@pytest.mark.parametrize("name", ["tagged_post_capture", "ingest_posts"])
def test_streams_read_single_files_of_any_store(spark, small, name):
    plain, uri = (rows_of(getattr(S, name)(spark, where)) for where in (small, f"file://{small}"))
    assert plain and plain == uri
