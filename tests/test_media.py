import tempfile

import pytest
from pyspark.sql import functions as F
from support import assert_matches_sql

from ridgeline.plans import media as M


@pytest.mark.parametrize("name", ["visual_histograms", "caption_ratings", "caption_collection", "targeted_sentiment"])
def test_media_tables_match_sql(spark, medium, name):
    assert_matches_sql(getattr(M, name)(spark, medium), medium, getattr(M, name.upper() + "_SQL"))


def test_vocabulary_sizes_sum_to_points(spark, medium):
    vocab = M.visual_vocabulary(spark, medium)
    assert vocab.count() == 10
    points = M._training_points(spark, medium).count()
    assert vocab.agg(F.sum("size")).first()[0] == points


def test_image_classifier_beats_majority_and_reuses_stages(spark, medium):
    root = tempfile.mkdtemp(prefix="images-")
    first = M.image_classifier(spark, medium, out_dir=root)
    first_rows = sorted(map(tuple, first.collect()))
    acc = spark.createDataFrame(first_rows, first.schema).select(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    rows = spark.createDataFrame(first_rows, first.schema)
    top = rows.groupBy("label").count().agg(F.max("count")).first()[0] / rows.count()
    assert acc > top
    again = M.image_classifier(spark, medium, out_dir=root)
    assert sorted(map(tuple, again.collect())) == first_rows


def test_stream_match_agrees_with_saved_model(spark, medium):
    flags = M.image_stream_match(spark, medium)
    _, words, _, model = M.image_stages(spark, medium)
    v = M.valid_descriptors(M.read_table(spark, medium, "descriptors"))
    batch = M.predict_images(model, M.word_counts(v, words))
    joined = flags.join(batch.withColumnRenamed("prediction", "p"), "image_id", "full")
    assert joined.where(F.col("p").isNull() | F.col("prediction").isNull() | (F.col("p") != F.col("prediction"))).count() == 0
    tags = [r.tag for r in M.recommended_tags(M.caption_recommendations(spark, medium)).collect()]
    assert flags.where(F.col("recommended") != F.col("prediction").isin(tags)).count() == 0


def test_caption_recommendations_cover_peer_tags(spark, medium):
    rated = {}
    for r in M.caption_ratings(spark, medium).collect():
        rated.setdefault(r.username, []).append((r.tag, r.rating))
    peer = min(rated, key=lambda name: (-len(rated[name]), name))
    means = {tag: sum(x for t, x in rated[peer] if t == tag) / sum(t == tag for t, _ in rated[peer]) for tag, _ in rated[peer]}
    got = {r.tag: r for r in M.caption_recommendations(spark, medium).collect()}
    assert means and {t: r.peer_rating for t, r in got.items()} == pytest.approx(means)
    assert any(r.score is not None for r in got.values())
