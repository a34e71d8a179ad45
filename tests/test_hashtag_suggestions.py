import json

import numpy as np

from ridgeline.operators import hashed
from ridgeline.plans import post_stream as S


def test_predictions_equal_plain_naive_bayes(spark, tmp_path):
    texts = [("food", "fresh soup bread soup"), ("food", "bread cheese"), ("sport", "goal match"), ("sport", "match match soup"), ("art", "paint")]
    rows = spark.createDataFrame(texts, "label string, text string").select("label", hashed.hashed_terms("text").alias("features"))
    model = hashed.fit(rows, str(tmp_path), smoothing=0.5)
    words = sorted({w for _, t in texts for w in t.split()})
    asked = ["soup", "match soup", "unknown words only", "paint goal", "bread bread match match match", ""]

    def plain(text):
        scores = {}
        for label in ("art", "food", "sport"):
            own = " ".join(t for c, t in texts if c == label).split()
            total = len(own) + 0.5 * (len(words) + 1)
            scores[label] = np.log(sum(c == label for c, _ in texts) / len(texts)) + sum(np.log((own.count(w) + 0.5) / total) for w in text.split())
        return max(sorted(scores), key=lambda c: round(scores[c], 9))

    df = spark.createDataFrame([(i, t) for i, t in enumerate(asked)], "i int, text string").select("i", hashed.hashed_terms("text").alias("features"))
    assert {r.i: r.prediction for r in model.predict(df).collect()} == {i: plain(t) for i, t in enumerate(asked)}


def test_suggestions_beat_the_most_common_tag(spark, medium, tmp_path):
    rows = S.suggest_hashtags(spark, medium, str(tmp_path)).collect()
    report = json.loads("".join(p.read_text() for p in (tmp_path / "report").glob("part-*")))
    assert len(rows) == len({r.post_id for r in rows}) and report["n"] == sum(r.has_tags for r in rows)
    assert report["suggested"] > report["most_common"]
