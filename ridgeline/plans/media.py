"""Captioned image jobs: visual words, image classes, caption ratings and caption sentiment.

Descriptors are 32 whole numbers per keypoint. Valid descriptors hold exactly 32 finite
values, and repeated (image_id, kp) rows are one descriptor. Training images are the
media ids with id mod 5 in {0, 1, 2}; the others are held out.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import text as tf
from ..operators import cluster as cl
from ..operators import evaluate as ev
from ..operators import recommend as rc
from ..operators import stages
from ..operators import text as tx
from ..session import run_folder, shared_root
from ..sources.tables import read_stream, read_table, table_path
from ..streaming import runner

# The nine image classes, in alphabetical order; a class's index is its tag_id.
CLASSES = ("bird", "cat", "dog", "fish", "fox", "mouse", "rabbit", "squirrel", "tortoise")
N_WORDS = 10
DIM = 32


def valid_descriptors(descriptors: DataFrame) -> DataFrame:
    """image_id, kp, features: exactly 32 finite values, one row per (image_id, kp)."""
    f = F.col("features")
    ok = f.isNotNull() & (F.size(f) == DIM) & F.forall(f, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return descriptors.where(ok).dropDuplicates(["image_id", "kp"]).select("image_id", "kp", "features")


_VALID_SQL = """v AS (SELECT image_id, kp, any_value(features) AS features FROM descriptors
      WHERE features IS NOT NULL AND len(features) = 32
        AND len(list_filter(features, lambda x: x IS NULL OR NOT isfinite(x))) = 0 GROUP BY image_id, kp)"""


def is_training(image_id: str = "image_id") -> F.Column:
    return F.pmod(F.col(image_id), F.lit(5)) <= 2


def word_counts(points: DataFrame, words: list[list[float]]) -> DataFrame:
    """image_id, counts: per image, how many of its descriptors lie nearest each word (ties to the lower word)."""
    near = points.select("image_id", cl.nearest(F.col("features"), words)["cluster"].alias("w"))
    return near.groupBy("image_id").agg(
        F.array(*[F.count_if(F.col("w") == i) for i in range(len(words))]).alias("counts")
    )


def histogram_rows(counts: DataFrame) -> DataFrame:
    """image_id, cluster, n, share: one row per image and word, zero counts included."""
    total = F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, x: a + x)
    return counts.select("image_id", total.alias("_t"), F.posexplode("counts").alias("cluster", "n")).select(
        "image_id", F.col("cluster").cast("int").alias("cluster"), F.col("n").cast("bigint").alias("n"),
        (F.col("n") / F.col("_t")).alias("share"),
    )


def shares(counts: DataFrame) -> DataFrame:
    """image_id, features: the share vector of an image's word counts."""
    total = F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, x: a + x)
    return counts.select("image_id", array_to_vector(F.transform("counts", lambda x: x / total)).alias("features"))


def fit_vocabulary(points: DataFrame, k: int = N_WORDS, max_iter: int = 10, seed: int = 1) -> KMeansModel:
    return cl.fit_kmeans(points, "features", k, max_iter, seed)


def _training_points(spark: SparkSession, base_dir: str) -> DataFrame:
    media_ids = read_table(spark, base_dir, "media").select(F.col("media_id").alias("image_id")).distinct()
    return valid_descriptors(read_table(spark, base_dir, "descriptors")).where(is_training()).join(
        media_ids, "image_id", "left_semi"
    )


def visual_vocabulary(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """k-means of training descriptors into ten visual words; saves the vocabulary and reports its cost."""
    out = run_folder(spark, "visual_vocabulary", out_dir)
    points = _training_points(spark, base_dir).persist()
    try:
        model = fit_vocabulary(points)
        model.write().overwrite().save(f"{out}/vocabulary")
        words = [list(map(float, c)) for c in model.clusterCenters()]
        sizes = points.select(cl.nearest(F.col("features"), words).alias("n")).groupBy("n.cluster").agg(
            F.count(F.lit(1)).alias("size"), F.sum("n.distance").alias("cost")
        ).collect()
    finally:
        points.unpersist()
    by = {r["cluster"]: (r["size"], r["cost"]) for r in sizes}
    report = {"cost": float(sum(c for _, c in by.values())), "training_cost": model.summary.trainingCost}
    spark.createDataFrame([(json.dumps(report),)], "report string").write.mode("overwrite").text(f"{out}/report")
    rows = [(i, w, int(by.get(i, (0, 0.0))[0])) for i, w in enumerate(words)]
    return spark.createDataFrame(rows, "cluster int, centre array<double>, size bigint")


def visual_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each image's descriptors nearest each word of the vocabulary of the first ten descriptors."""
    v = valid_descriptors(read_table(spark, base_dir, "descriptors"))
    words = [list(map(float, r["features"])) for r in v.orderBy("image_id", "kp").limit(N_WORDS).collect()]
    return histogram_rows(word_counts(v, words))


VISUAL_HISTOGRAMS_SQL = f"""WITH {_VALID_SQL},
w AS (SELECT CAST(row_number() OVER (ORDER BY image_id, kp) - 1 AS INTEGER) AS cluster, features AS c FROM v
      ORDER BY image_id, kp LIMIT 10),
a AS (SELECT v.image_id, w.cluster FROM v, w
      QUALIFY row_number() OVER (PARTITION BY v.image_id, v.kp ORDER BY list_distance(v.features, w.c), w.cluster) = 1),
t AS (SELECT image_id, count(*) AS total FROM v GROUP BY image_id)
SELECT t.image_id, w.cluster, count(a.cluster) AS n, count(a.cluster) / t.total AS share
FROM t CROSS JOIN w LEFT JOIN a ON a.image_id = t.image_id AND a.cluster = w.cluster
GROUP BY t.image_id, w.cluster, t.total"""


def _stage_root(spark: SparkSession, job: str, base_dir: str, out_dir: str | None) -> str:
    """A folder keyed on the job and its input folder, so reruns over the same tables reuse saved stages."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{shared_root(spark)}/{job}-{hashlib.sha1(base_dir.encode()).hexdigest()[:12]}"


def image_classifier_classifier() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="label", outputCol="label_index", stringOrderType="alphabetAsc"),
        NaiveBayes(modelType="multinomial", smoothing=1.0, featuresCol="features", labelCol="label_index",
                   predictionCol="pred_index"),
    ])


def image_stages(spark: SparkSession, base_dir: str, out_dir: str | None = None):
    """(root, vocabulary words, image histograms, model), each read from its saved stage when present.

    Stages are kept for the files they were built from: changed tables get new ones.
    """
    root = _stage_root(spark, "image_classifier", base_dir, out_dir)
    kept = f"{root}/stages-{stages.input_key(spark, *(table_path(base_dir, t) for t in ('media', 'descriptors')))}"
    labels = read_table(spark, base_dir, "media").groupBy(F.col("media_id").alias("image_id")).agg(
        F.first("tag").alias("label")
    )
    desc = stages.materialize(
        spark, f"{kept}/descriptors",
        lambda: valid_descriptors(read_table(spark, base_dir, "descriptors")).join(labels.select("image_id"), "image_id", "left_semi"),
    )
    vocab = stages.materialize_model(
        spark, f"{kept}/vocabulary", lambda: fit_vocabulary(desc.where(is_training())), KMeansModel
    )
    words = [list(map(float, c)) for c in vocab.clusterCenters()]
    hist = stages.materialize(spark, f"{kept}/histograms", lambda: word_counts(desc, words).join(labels, "image_id"))
    model = stages.materialize_model(
        spark, f"{kept}/model",
        lambda: image_classifier_classifier().fit(shares(hist.where(is_training())).join(labels, "image_id")),
        PipelineModel,
    )
    return root, words, hist, model


def predict_images(model: PipelineModel, counts: DataFrame) -> DataFrame:
    """image_id, prediction (class name) for images given by their word counts."""
    names = model.stages[0].labels
    scored = model.stages[1].transform(shares(counts))
    return IndexToString(inputCol="pred_index", outputCol="prediction", labels=names).transform(scored).select(
        "image_id", "prediction"
    )


def image_classifier(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bag-of-visual-words Naive Bayes over the nine classes, predicting the held-out images.

    Saves descriptors, vocabulary, histograms and model as stages, reusing any already saved.
    """
    root, _, hist, model = image_stages(spark, base_dir, out_dir)
    test = hist.where(~is_training())
    pred = predict_images(model, test.select("image_id", "counts")).join(test.select("image_id", "label"), "image_id")
    pred.select("image_id", "label", "prediction").write.mode("overwrite").parquet(f"{root}/predictions")
    result = spark.read.parquet(f"{root}/predictions")
    report = ev.classification_report(result, "label", "prediction")
    spark.createDataFrame([(json.dumps(report),)], "report string").write.mode("overwrite").text(f"{root}/report")
    return result


def distinct_media(spark: SparkSession, base_dir: str) -> DataFrame:
    return tx.distinct_by(read_table(spark, base_dir, "media"), "media_id")


def caption_ratings_of(media: DataFrame) -> DataFrame:
    """media_id, username, tag, rating = 1 + sentiment class of the letters-only, lower-cased caption."""
    toks = F.filter(F.split(tf.letters_only("caption"), " ", -1), lambda t: t != "")
    return media.where(F.col("caption").isNotNull()).select("media_id", "username", "tag", toks.alias("toks")).where(
        F.size("toks") > 0
    ).select(
        "media_id", "username", "tag", (tf.sentiment_class(tf.lexicon_score(F.col("toks"))) + 1.0).alias("rating")
    )


def caption_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings from captions: user = username, item = tag, rating = caption sentiment 1-5."""
    return caption_ratings_of(distinct_media(spark, base_dir))


_POS = "[" + ",".join(f"'{w}'" for w in tf.POSITIVE_WORDS) + "]"
_NEG = "[" + ",".join(f"'{w}'" for w in tf.NEGATIVE_WORDS) + "]"
CAPTION_RATINGS_SQL = f"""
WITH m AS (SELECT DISTINCT ON (media_id) media_id, username, tag, caption FROM media WHERE caption IS NOT NULL),
t AS (SELECT media_id, username, tag,
             list_filter(string_split(lower(regexp_replace(caption, '[^a-zA-Z]', ' ', 'g')), ' '), lambda x: x <> '') AS toks FROM m),
s AS (SELECT *, len(list_filter(toks, lambda x: list_contains({_POS}, x))) - len(list_filter(toks, lambda x: list_contains({_NEG}, x))) AS sc
      FROM t WHERE len(toks) > 0)
SELECT media_id, username, tag, 2 + greatest(-2, least(2, sc)) + 1.0 AS rating FROM s
"""


def caption_recommendations(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scores, for the second most active captioner, of the tags the most active one rated (ALS rank 12)."""
    ratings = caption_ratings(spark, base_dir)
    activity = ratings.groupBy("username").agg(F.count(F.lit(1)).alias("n"))
    top = activity.orderBy(F.desc("n"), F.asc("username")).limit(2).collect()
    if len(top) < 2:
        raise ValueError("caption recommendations need at least two users with rated captions")
    peer, target = top[0]["username"], top[1]["username"]
    avg = ratings.groupBy("username", "tag").agg(F.avg("rating").alias("rating"))
    users = rc.dense_index(avg, "username", "user_id")
    tags = rc.dense_index(avg, "tag", "item_id")
    data = avg.join(users, "username").join(tags, "tag").persist()
    try:
        model = rc.als(rank=12, max_iter=10, reg=0.1, cold_start="nan").fit(data.select("user_id", "item_id", "rating"))
        peer_rows = data.where(F.col("username") == peer).select("tag", "item_id", F.col("rating").alias("peer_rating"))
        target_id = users.where(F.col("username") == target).select("user_id")
        # the target is one row, so pairing it with the peer's tags adds no rows
        scored = rc.score_pairs(model, peer_rows.join(F.broadcast(target_id), how="cross"))
        out = run_folder(spark, "caption_recommendations", out_dir)
        scored.select(
            "tag", "peer_rating",
            F.when(F.isnan("prediction"), F.lit(None).cast("double")).otherwise(F.col("prediction").cast("double")).alias("score"),
        ).write.mode("overwrite").parquet(out)
    finally:
        data.unpersist()
    return spark.read.parquet(out)


def recommended_tags(recs: DataFrame, k: int = 3) -> DataFrame:
    """tag: the ``k`` best-scored tags, ties by tag; unscored tags come last."""
    return recs.orderBy(F.desc_nulls_last("score"), F.asc("tag")).limit(k).select("tag")


def image_stream_match(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Classify images arriving on the descriptor stream and flag predictions among the recommended tags.

    Word counts per image are kept in streaming state (update mode), so an image whose
    descriptors arrive over several batches is classified on all of them. Each batch
    publishes the flags of the images it changed to its own folder.
    """
    out = run_folder(spark, "image_stream_match", out_dir)
    _, words, _, model = image_stages(spark, base_dir)
    rec = recommended_tags(caption_recommendations(spark, base_dir)).collect()
    tags = [r["tag"] for r in rec]
    stream = read_stream(spark, base_dir, "descriptors", max_files_per_trigger)
    v = stream.where(
        F.col("features").isNotNull() & (F.size("features") == DIM)
        & F.forall("features", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    ).dropDuplicates(["image_id", "kp"])
    near = v.select("image_id", cl.nearest(F.col("features"), words)["cluster"].alias("w"))
    counts = near.groupBy("image_id").agg(F.array(*[F.count_if(F.col("w") == i) for i in range(len(words))]).alias("counts"))

    def on_batch(df: DataFrame, batch_id: int) -> None:
        # the batch is used twice; persisting it runs the stateful part once
        df = df.persist()
        flagged = predict_images(model, df).join(df.select("image_id", "counts"), "image_id").select(
            "image_id", "prediction", F.col("prediction").isin(tags).alias("recommended"),
            F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, x: a + x).alias("n"),
        )
        runner.write_batch(flagged, f"{out}/flags", batch_id)
        df.unpersist()

    runner.run_to_end(counts, f"{out}/_checkpoint", on_batch, output_mode="update")
    schema = T.StructType([T.StructField("image_id", T.LongType()), T.StructField("prediction", T.StringType()),
                           T.StructField("recommended", T.BooleanType()), T.StructField("n", T.LongType())])
    flags = runner.read_batches(spark, f"{out}/flags", schema)
    # an image's latest flags are those computed on its most descriptors
    return flags.groupBy("image_id").agg(F.max_by(F.struct("prediction", "recommended"), "n").alias("f")).select(
        "image_id", "f.prediction", "f.recommended"
    )


def caption_collection(spark: SparkSession, base_dir: str, per_tag: int = 100, out_dir: str | None = None) -> DataFrame:
    """The newest ``per_tag`` posts with a well-formed link per tag, numbered tags, written as ';' CSV."""
    m = distinct_media(spark, base_dir)
    ws = "[ \\t\\n\\r\\f\\x0B]"
    ok = F.col("link").rlike(f"^(?i)https?://[^/?#{ws[1:-1]}]+") & ~F.col("link").rlike(ws)
    kept = m.where(F.col("link").isNotNull() & ok)
    w = Window.partitionBy("tag").orderBy(F.desc("created_at"), F.desc("media_id"))
    top = kept.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= per_tag)
    tag_id = F.array_position(F.lit(list(CLASSES)), F.col("tag")) - 1
    result = top.select(
        "media_id", "username", "caption", "tag",
        F.when(tag_id >= 0, tag_id).cast("int").alias("tag_id"), "link",
    )
    out = run_folder(spark, "caption_collection", out_dir)
    result.write.mode("overwrite").parquet(f"{out}/table")
    table = spark.read.parquet(f"{out}/table")
    table.write.mode("overwrite").option("sep", ";").option("header", True).option("quoteAll", True).option(
        "escape", '"'
    ).csv(f"{out}/captions_csv")
    return table


_CLASSES_SQL = "[" + ",".join(f"'{c}'" for c in CLASSES) + "]"
CAPTION_COLLECTION_SQL = f"""
WITH m AS (SELECT DISTINCT ON (media_id) * FROM media),
k AS (SELECT * FROM m WHERE link IS NOT NULL AND regexp_matches(link, '^(?i)https?://[^/?# \\t\\n\\r\\f\\x0B]+')
        AND NOT regexp_matches(link, '[ \\t\\n\\r\\f\\x0B]'))
SELECT media_id, username, caption, tag, CAST(list_position({_CLASSES_SQL}, tag) - 1 AS INTEGER) AS tag_id, link
FROM k QUALIFY row_number() OVER (PARTITION BY tag ORDER BY created_at DESC, media_id DESC) <= 100
"""

# The animal classes a caption sentence can mention.
TARGETS = ("dog", "cat", "mouse", "rabbit", "squirrel", "bird", "fox", "tortoise", "fish")


def targeted_sentiment(spark: SparkSession, base_dir: str, targets: tuple[str, ...] = TARGETS) -> DataFrame:
    """Per animal class, the caption sentences mentioning it and their lexicon sentiment."""
    m = distinct_media(spark, base_dir).where(F.col("caption").isNotNull())
    sent = m.select(F.explode(tf.sentences("caption", ".!?;\n")).alias("s")).select(tf.letter_tokens("s").alias("toks"))
    scored = sent.select(
        F.array_intersect(F.col("toks"), F.lit(list(targets))).alias("hit"), tf.lexicon_score(F.col("toks")).alias("score")
    ).where(F.size("hit") > 0)
    return scored.select(F.explode("hit").alias("target"), "score").groupBy("target").agg(
        F.count(F.lit(1)).alias("n_sentences"), F.count_if(F.col("score") > 0).alias("positive"),
        F.count_if(F.col("score") < 0).alias("negative"), F.sum("score").cast("bigint").alias("total_score"),
    )


_TARGETS_SQL = "[" + ",".join(f"'{t}'" for t in TARGETS) + "]"
TARGETED_SENTIMENT_SQL = f"""
WITH m AS (SELECT DISTINCT ON (media_id) media_id, caption FROM media WHERE caption IS NOT NULL),
s AS (SELECT unnest(regexp_split_to_array(caption, '[.!?;\\n]')) AS s FROM m),
t AS (SELECT list_transform(regexp_extract_all(s, '\\p{{L}}+'), lambda x: lower(x)) AS toks FROM s),
c AS (SELECT list_distinct(list_filter(toks, lambda x: list_contains({_TARGETS_SQL}, x))) AS hit,
             len(list_filter(toks, lambda x: list_contains({_POS}, x))) - len(list_filter(toks, lambda x: list_contains({_NEG}, x))) AS score
      FROM t)
SELECT target, count(*) AS n_sentences, count(*) FILTER (WHERE score > 0) AS positive,
       count(*) FILTER (WHERE score < 0) AS negative, CAST(sum(score) AS BIGINT) AS total_score
FROM (SELECT unnest(hit) AS target, score FROM c WHERE len(hit) > 0) GROUP BY target
"""
