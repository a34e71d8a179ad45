import datetime

from support import assert_matches_sql, rows_of

from ridgeline.plans import posts as P


def test_word_count_matches_sql(spark, medium):
    assert_matches_sql(P.word_count(spark, medium), medium, P.WORD_COUNT_SQL)


def test_top_words_matches_sql(spark, medium):
    got = P.top_words(spark, medium)
    assert [f.name for f in got.schema] == ["rank", "word", "n"]
    assert_matches_sql(got, medium, P.TOP_WORDS_SQL)


def test_normalized_terms_matches_sql(spark, medium):
    assert_matches_sql(P.normalized_terms(spark, medium), medium, P.NORMALIZED_TERMS_SQL)


def test_tfidf_matches_sql(spark, medium):
    assert_matches_sql(P.tfidf_weights(spark, medium), medium, P.TFIDF_WEIGHTS_SQL)


def test_distinct_terms_within_tolerance(spark, medium):
    from support import sql_rows
    got = dict((r[0], r[1]) for r in rows_of(P.distinct_terms_per_day(spark, medium)))
    want = dict((r[0], r[1]) for r in sql_rows(medium, P.DISTINCT_TERMS_PER_DAY_SQL))
    assert got.keys() == want.keys()
    for d in want:
        assert abs(got[d] - want[d]) <= 0.05 * want[d]


def test_heavy_hitters_match_sql(spark, medium):
    assert_matches_sql(P.daily_hashtag_heavy_hitters(spark, medium), medium, P.DAILY_HASHTAG_HEAVY_HITTERS_SQL)


def test_sentences_and_sentiment_on_built_rows(spark):
    # made-up posts for the test
    rows = [
        (1, "Great day. I love this fun good park!\nbad"),
        (2, "   "),
        (3, None),
        (4, "ab. cd"),
        (5, "Horrible, awful, terrible... sad bad."),
    ]
    df = spark.createDataFrame(rows, "post_id long, text string")
    from ridgeline.operators import text as tx
    ls = {r.post_id: (r.sentence, r.position, r.length) for r in tx.longest_sentence(df, "post_id").collect()}
    assert ls[1] == ("I love this fun good park", 1, 25)
    assert 2 not in ls and 3 not in ls
    assert ls[4] == ("ab", 0, 2)
    s = {r.post_id: (r.score, r.sentiment_class, r.sentiment) for r in tx.sentiment(df, "post_id").collect()}
    assert s[1] == (3, 4, "very positive")
    assert s[5] == (-3, 0, "very negative")  # the first piece, before the dots, is longest
    assert s[4] == (0, 2, "neutral")


def test_hashtag_sentiment_counts_a_tag_once_per_post(spark):
    # invented posts for the test
    day = datetime.datetime(2026, 3, 2, 23, 59)
    posts = spark.createDataFrame([
        (day, "I love this great day", ["Food", "food", None]), (day, "terrible awful food", ["FOOD", "x"]),
        (day, "good", []), (day, None, ["food"]), (day, "good", None),
    ], "ts timestamp, text string, hashtags array<string>")
    got = {(str(r.day), r.tag): (r.n_posts, r.n_positive, r.n_negative) for r in P.hashtag_sentiment(posts).collect()}
    assert got == {("2026-03-02", "food"): (2, 1, 1), ("2026-03-02", "x"): (1, 0, 1)}
