"""Audio jobs over decoded clips: time-domain, spectral, band and beat features, and cry/laugh models.

Samples repeated at one (clip_id, pos) are one sample and NaN amplitudes are dropped
before any feature. A clip is known by label and file name together.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier, NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import bands as bd
from ..operators import evaluate as ev
from ..operators import signals as sg
from ..operators.recommend import dense_index
from ..session import run_folder
from ..sources.tables import read_table
from ..sources.wave import read_levels

FEATURES = ["crossing_rate", "lpc1"]


def samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return sg.clean_samples(read_table(spark, base_dir, "samples"))


# the NaN test goes through text so that no engine can skip it on column statistics
_S = """s AS (SELECT clip_id, pos, any_value(amp) AS amp FROM samples
      WHERE NOT isnan(CAST(CAST(amp AS VARCHAR) AS DOUBLE)) GROUP BY clip_id, pos)"""


def zero_crossings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sign changes between consecutive samples of each clip, and their rate."""
    return sg.zero_crossings(samples(spark, base_dir))


_ZC = """z AS (SELECT clip_id, count(*) AS n_samples,
             count(*) FILTER (WHERE prev IS NOT NULL AND (prev >= 0) <> (amp >= 0)) AS crossings
             FROM (SELECT clip_id, amp, lag(amp) OVER (PARTITION BY clip_id ORDER BY pos) AS prev FROM s) GROUP BY clip_id)"""
ZERO_CROSSINGS_SQL = f"""WITH {_S}, {_ZC}
SELECT clip_id, n_samples, crossings, CASE WHEN n_samples > 1 THEN crossings / (n_samples - 1) END AS rate FROM z"""


def clip_autocorrelation(spark: SparkSession, base_dir: str, max_lag: int = 8) -> DataFrame:
    """Lagged product sums r for lags 0..max_lag and their ratio rn to r at lag 0."""
    return sg.autocorrelation(samples(spark, base_dir), max_lag)


_AC = """l AS (SELECT range AS lag FROM range(9)),
r AS (SELECT a.clip_id, l.lag, sum(a.amp * b.amp) AS r FROM s a CROSS JOIN l JOIN s b
      ON b.clip_id = a.clip_id AND b.pos = a.pos + l.lag GROUP BY a.clip_id, l.lag),
ac AS (SELECT c.clip_id, CAST(l.lag AS INTEGER) AS lag, coalesce(r.r, 0.0) AS r FROM (SELECT DISTINCT clip_id FROM s) c
       CROSS JOIN l LEFT JOIN r ON r.clip_id = c.clip_id AND r.lag = l.lag),
acn AS (SELECT clip_id, lag, r, CASE WHEN r0 <> 0 THEN r / r0 END AS rn
        FROM ac JOIN (SELECT clip_id, r AS r0 FROM ac WHERE lag = 0) USING (clip_id))"""
CLIP_AUTOCORRELATION_SQL = f"WITH {_S}, {_AC} SELECT clip_id, lag, r, rn FROM acn"


def frame_energy(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMS of each clip and the share of its 64-sample frames quieter than its mean frame RMS."""
    return sg.frame_energy(samples(spark, base_dir))


_FE = """f AS (SELECT clip_id, pos // 64 AS fr, count(*) AS n, sum(amp * amp) AS ss, sqrt(sum(amp * amp) / count(*)) AS rms
      FROM s GROUP BY clip_id, pos // 64),
c AS (SELECT clip_id, sqrt(sum(ss) / sum(n)) AS rms, count(*) AS n_frames, avg(rms) AS m FROM f GROUP BY clip_id),
fe AS (SELECT c.clip_id, c.rms, c.n_frames, count(*) FILTER (WHERE f.rms < c.m) / c.n_frames AS low_energy_share
       FROM c JOIN f USING (clip_id) GROUP BY c.clip_id, c.rms, c.n_frames)"""
FRAME_ENERGY_SQL = f"WITH {_S}, {_FE} SELECT * FROM fe"


def spectra(spark: SparkSession, base_dir: str) -> DataFrame:
    return sg.spectra(samples(spark, base_dir))


def clip_spectrum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Magnitude and power of bins 0-128 of every 256-sample frame of every clip."""
    return sg.spectrum_rows(spectra(spark, base_dir))


_SP = """fp AS (SELECT clip_id, pos // 256 AS frame, pos % 256 AS n, amp FROM s),
bins AS (SELECT range AS bin FROM range(129)),
d AS (SELECT clip_id, frame, bin, sum(amp * cos(2 * pi() * bin * n / 256)) AS re, sum(amp * sin(2 * pi() * bin * n / 256)) AS im
      FROM fp CROSS JOIN bins GROUP BY clip_id, frame, bin),
sp AS (SELECT clip_id, CAST(frame AS INTEGER) AS frame, CAST(bin AS INTEGER) AS bin, sqrt(re * re + im * im) AS m,
              re * re + im * im AS p FROM d)"""
CLIP_SPECTRUM_SQL = f"WITH {_S}, {_SP} SELECT clip_id, frame, bin, m AS magnitude, p AS power FROM sp"


def spectral_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spectral centroid, spread and magnitude variability of each frame."""
    return sg.spectral_shape(spectra(spark, base_dir))


SPECTRAL_SHAPE_SQL = f"""WITH {_S}, {_SP},
t AS (SELECT clip_id, frame, sum(p) AS tp, sum(bin * p) / nullif(sum(p), 0) AS centroid, stddev_pop(m) AS variability
      FROM sp GROUP BY clip_id, frame)
SELECT t.clip_id, t.frame, CASE WHEN tp > 0 THEN centroid END AS centroid,
       CASE WHEN tp > 0 THEN sqrt(sum((sp.bin - centroid) * (sp.bin - centroid) * sp.p) / tp) END AS spread, variability
FROM t JOIN sp USING (clip_id, frame) GROUP BY t.clip_id, t.frame, tp, centroid, variability"""


def spectral_rolloff(spark: SparkSession, base_dir: str, share: float = 0.85) -> DataFrame:
    """First bin at which the cumulative power of each frame reaches ``share`` of its total."""
    return sg.spectral_rolloff(spectra(spark, base_dir), share)


SPECTRAL_ROLLOFF_SQL = f"""WITH {_S}, {_SP},
c AS (SELECT clip_id, frame, bin, sum(p) OVER (PARTITION BY clip_id, frame ORDER BY bin) AS cp,
             sum(p) OVER (PARTITION BY clip_id, frame) AS tp FROM sp)
SELECT clip_id, frame, CASE WHEN max(tp) > 0 THEN CAST(min(bin) FILTER (WHERE cp >= 0.85 * tp) AS INTEGER) END AS rolloff_bin
FROM c GROUP BY clip_id, frame"""


def spectral_flux(spark: SparkSession, base_dir: str) -> DataFrame:
    """Squared change of the magnitude spectrum from the previous frame, where it exists."""
    return sg.spectral_flux(spectra(spark, base_dir))


SPECTRAL_FLUX_SQL = f"""WITH {_S}, {_SP}
SELECT a.clip_id, a.frame, sum((a.m - b.m) * (a.m - b.m)) AS flux FROM sp a JOIN sp b
ON b.clip_id = a.clip_id AND b.frame = a.frame - 1 AND b.bin = a.bin GROUP BY a.clip_id, a.frame"""


def spectral_peaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of spectral peaks and spectral compactness of each frame."""
    return sg.spectral_peaks(spectra(spark, base_dir))


SPECTRAL_PEAKS_SQL = f"""WITH {_S}, {_SP},
n AS (SELECT clip_id, frame, bin, m, lag(m) OVER w AS mp, lead(m) OVER w AS mn FROM sp
      WINDOW w AS (PARTITION BY clip_id, frame ORDER BY bin))
SELECT clip_id, frame, CAST(count(*) FILTER (WHERE mp IS NOT NULL AND mn IS NOT NULL AND m > mp AND m > mn) AS INTEGER) AS n_peaks,
       coalesce(sum(abs(ln(m) - (ln(mp) + ln(m) + ln(mn)) / 3)) FILTER (WHERE mp > 0 AND m > 0 AND mn > 0), 0.0) AS compactness
FROM n GROUP BY clip_id, frame"""


def band_energies(spark: SparkSession, base_dir: str) -> DataFrame:
    """26 mel band energies of each frame's power spectrum and 13 cepstral coefficients of their logs.

    Filters span 0 Hz to half of each clip's sample rate.
    """
    rates = read_table(spark, base_dir, "clips").select("clip_id", "sample_rate")
    return bd.band_energies(spectra(spark, base_dir).join(rates, "clip_id"))


def area_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-dimensional moments of each clip's cepstral surface over frame and coefficient."""
    return bd.area_moments(band_energies(spark, base_dir))


def beat_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strongest periodicity of each clip's 64-sample frame-RMS series and the total of its autocorrelation."""
    return sg.beat_features(samples(spark, base_dir))


BEAT_FEATURES_SQL = f"""WITH {_S},
e AS (SELECT clip_id, pos // 64 AS t, sqrt(avg(amp * amp)) AS e FROM s GROUP BY clip_id, pos // 64),
tt AS (SELECT clip_id, max(pos) // 64 + 1 AS T FROM s GROUP BY clip_id),
l AS (SELECT tt.clip_id, g.lag FROM tt, LATERAL (SELECT unnest(range(1, least(tt.T - 1, 32) + 1)) AS lag) g),
r AS (SELECT l.clip_id, l.lag, coalesce((SELECT sum(a.e * b.e) FROM e a JOIN e b ON b.clip_id = a.clip_id AND b.t = a.t + l.lag
                                          WHERE a.clip_id = l.clip_id), 0.0) AS r FROM l),
best AS (SELECT clip_id, arg_min(lag, (-r, lag)) AS lag, max(r) AS strength, sum(r) AS total FROM r GROUP BY clip_id)
SELECT tt.clip_id, CAST(best.lag AS INTEGER) AS strongest_lag, best.strength, coalesce(best.total, 0.0) AS total
FROM tt LEFT JOIN best USING (clip_id)"""


def features(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per clip with samples: clip_id, file_name, label, sample_rate, crossing_rate, lpc1, rms."""
    # three features read the cleaned samples; a reliable checkpoint deduplicates them once
    s = samples(spark, base_dir).checkpoint()
    zc = sg.zero_crossings(s).select("clip_id", F.col("rate").alias("crossing_rate"))
    lpc = sg.autocorrelation(s, 1).where("lag = 1").select("clip_id", F.col("rn").alias("lpc1"))
    rms = sg.frame_energy(s).select("clip_id", "rms")
    clips = read_table(spark, base_dir, "clips").select("clip_id", "file_name", "label", "sample_rate")
    return clips.join(zc, "clip_id").join(lpc, "clip_id").join(rms, "clip_id").select(
        "clip_id", "file_name", "label", "sample_rate", "crossing_rate", "lpc1", "rms"
    )


def clip_features(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The labelled feature table of all clips with samples, written for classification."""
    out = run_folder(spark, "clip_features", out_dir)
    features(spark, base_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


CLIP_FEATURES_SQL = f"""WITH {_S}, {_ZC}, {_AC}, {_FE}
SELECT c.clip_id, c.file_name, c.label, c.sample_rate,
       CASE WHEN z.n_samples > 1 THEN z.crossings / (z.n_samples - 1) END AS crossing_rate, acn.rn AS lpc1, fe.rms
FROM clips c JOIN z USING (clip_id) JOIN acn ON acn.clip_id = c.clip_id AND acn.lag = 1 JOIN fe ON fe.clip_id = c.clip_id"""


def clip_classifier() -> Pipeline:
    """Gaussian Naive Bayes on crossing rate and the first prediction coefficient, labels cry/laugh."""
    return Pipeline(stages=[
        StringIndexer(inputCol="label", outputCol="label_index", stringOrderType="alphabetAsc"),
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        NaiveBayes(modelType="gaussian", featuresCol="features", labelCol="label_index", predictionCol="pred_index"),
    ])


def _predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    return IndexToString(inputCol="pred_index", outputCol="prediction", labels=labels).transform(model.transform(df))


def _trainable(feats: DataFrame) -> DataFrame:
    return feats.where(
        F.col("label").isNotNull() & F.col("crossing_rate").isNotNull() & F.col("lpc1").isNotNull()
    )


def with_folds(data: DataFrame, folds: int) -> DataFrame:
    """``data`` with ``fold``: within each label, clips in order of clip_id are dealt to the folds in turn.

    Clips are numbered over all labels at once, so that no task holds a whole label.
    """
    keyed = data.withColumn("_key", F.struct("label", "clip_id"))
    index = dense_index(keyed, "_key", "_i")
    first = index.groupBy(F.col("_key.label").alias("label")).agg(F.min("_i").alias("_first"))
    return keyed.join(index, "_key").join(first, "label").withColumn(
        "fold", ((F.col("_i") - F.col("_first")) % folds).cast("int")).drop("_key", "_i", "_first")


def audio_cross_validation(spark: SparkSession, base_dir: str, folds: int = 4, out_dir: str | None = None) -> DataFrame:
    """Stratified k-fold out-of-fold predictions of the clip classifier, with an evaluation report."""
    out = run_folder(spark, "audio_cross_validation", out_dir)
    data = with_folds(_trainable(features(spark, base_dir)).checkpoint(), folds).persist()
    try:
        parts = []
        for k in range(folds):
            model = clip_classifier().fit(data.where(F.col("fold") != k))
            parts.append(_predict(model, data.where(F.col("fold") == k)).select("clip_id", "label", "fold", "prediction"))
        pooled = parts[0]
        for p in parts[1:]:
            pooled = pooled.unionByName(p)
        pooled.write.mode("overwrite").parquet(f"{out}/predictions")
    finally:
        data.unpersist()
    result = spark.read.parquet(f"{out}/predictions")
    report = ev.classification_report(result, "label", "prediction")
    spark.createDataFrame([(json.dumps(report),)], "report string").write.mode("overwrite").text(f"{out}/report")
    return result


def classify_clips(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Label the unlabelled clips cry or laugh with the classifier fitted on every labelled clip; saves the model."""
    out = run_folder(spark, "classify_clips", out_dir)
    feats = features(spark, base_dir).checkpoint()
    model = clip_classifier().fit(_trainable(feats))
    model.write().overwrite().save(f"{out}/model")
    todo = feats.where(F.col("label").isNull() & F.col("crossing_rate").isNotNull() & F.col("lpc1").isNotNull())
    return _predict(model, todo).select("clip_id", "prediction")


def clip_notes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which musical notes sound in each clip: constant-Q energy per semitone from 110 Hz up."""
    rates = read_table(spark, base_dir, "clips").select("clip_id", "sample_rate")
    return bd.note_energies(samples(spark, base_dir).join(rates, "clip_id"))


def imported_clips(spark: SparkSession, root: str) -> DataFrame:
    """Length and level of the WAV files ``root/<label>/<clip_id>.wav``; the folder 'unlabelled' is no label."""
    seconds = F.col("n_samples") / F.col("sample_rate")
    return read_levels(spark, root).select(
        F.regexp_extract("name", r"^(\d+)\.wav$", 1).cast("bigint").alias("clip_id"), F.nullif("label", F.lit("unlabelled")).alias("label"),
        "sample_rate", "n_samples", seconds.alias("seconds"), "peak", "n_clipped")


def clip_tree() -> Pipeline:
    """A decision tree on crossing rate and the first prediction coefficient, with two clips or more in each leaf."""
    return Pipeline(stages=[
        StringIndexer(inputCol="label", outputCol="label_index", stringOrderType="alphabetAsc"),
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        DecisionTreeClassifier(featuresCol="features", labelCol="label_index", predictionCol="pred_index", minInstancesPerNode=2, maxBins=256, seed=1),
    ])


def tree_bounds(tree: DecisionTreeClassificationModel) -> list[dict[str, float]]:
    """For each leaf, left to right, the bounds on the path to it: (feature, 'above' or 'up_to') to value."""
    leaves = []

    def walk(node, bounds):
        if node.subtreeDepth() == 0:
            leaves.append(bounds)
            return
        name, cut = FEATURES[node.split().featureIndex()], node.split().threshold()
        walk(node.leftChild(), bounds | {(name, "up_to"): cut})
        walk(node.rightChild(), bounds | {(name, "above"): cut})

    walk(tree._call_java("rootNode"), {})
    return leaves


def cry_laugh_rules(spark: SparkSession, base_dir: str, folds: int = 4, out_dir: str | None = None) -> DataFrame:
    """Readable rules that tell crying from laughing clips: one row per leaf of a decision tree fitted on all clips.

    The tree is saved, with a report of trees that were tested on clips they had not seen.
    """
    out = run_folder(spark, "cry_laugh_rules", out_dir)
    data = with_folds(_trainable(features(spark, base_dir)).checkpoint(), folds).checkpoint()
    if data.isEmpty():
        leaves = []
    else:
        model = clip_tree().fit(data)
        model.write().overwrite().save(f"{out}/tree")
        leaves = tree_bounds(model.stages[-1])
        unseen = [_predict(clip_tree().fit(data.where(F.col("fold") != k)), data.where(F.col("fold") == k)).select("label", "prediction")
                  for k in range(folds) if not data.where(F.col("fold") == k).isEmpty() and not data.where(F.col("fold") != k).isEmpty()]
        if unseen:
            report = ev.classification_report(reduce(DataFrame.union, unseen).checkpoint(), "label", "prediction")
            spark.createDataFrame([(json.dumps(report),)], "report string").write.mode("overwrite").text(f"{out}/report")
    names = {(f, side): f"{short}_{side}" for f, short in zip(FEATURES, ("crossing", "lpc1")) for side in ("above", "up_to")}
    rules = spark.createDataFrame([(i, *[b.get(k) for k in names]) for i, b in enumerate(leaves, 1)],
                                  "rule int, " + ", ".join(f"{n} double" for n in names.values()))
    inside = [F.col(names[f, "above"]).isNull() | (F.col(f) > F.col(names[f, "above"])) for f in FEATURES]
    inside += [F.col(names[f, "up_to"]).isNull() | (F.col(f) <= F.col(names[f, "up_to"])) for f in FEATURES]
    counts = data.join(F.broadcast(rules), reduce(Column.__and__, inside)).groupBy("rule", "label").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("rule").agg(F.min(F.struct(-F.col("n"), "label")).alias("best"), F.sum("n").alias("n_clips"))
    return rules.join(best, "rule").select(*rules.columns, "best.label", "n_clips", (-F.col("best.col1")).alias("n_correct"))
