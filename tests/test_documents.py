import math
from collections import Counter

import pytest
from ridgeline.operators import langid as li


def test_language_scores_equal_a_direct_count(spark, tmp_path):
    # short invented texts for the test
    train = [("the cat and the dog", "en"), ("le chat et le chien", "fr"), ("then the end", "en")]
    tests = [(1, "the hen"), (2, "le chien"), (3, "zz"), (4, "qqqqq"), (5, "")]
    li.fit_language_model(spark.createDataFrame(train, "text string, lang string"), str(tmp_path))
    docs = spark.createDataFrame(tests, "doc_id long, text string")
    got = {r.doc_id: r.prediction for r in li.predict_language(spark, str(tmp_path), docs, "doc_id").collect()}

    def grams(text):
        return [text[i : i + 3] for i in range(len(text) - 2)]

    counts = {x: Counter(g for t, lang in train if lang == x for g in grams(t)) for x in ("en", "fr")}
    known = set(counts["en"]) | set(counts["fr"])

    def score(text, x):
        total = sum(counts[x].values()) + len(known)
        prior = math.log(sum(lang == x for _, lang in train))
        return prior + sum(math.log((counts[x][g] + 1) / total) for g in grams(text) if g in known)

    assert got == {i: max(("en", "fr"), key=lambda x: score(t, x)) for i, t in tests}
