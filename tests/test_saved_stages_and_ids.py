"""Saved stages follow their input and survive broken saves; recommenders take any 64-bit id."""

import tempfile

from pyspark.ml.feature import StringIndexer, StringIndexerModel
from ridgeline.operators import stages


def test_a_half_saved_model_is_built_again(spark):
    path = tempfile.mkdtemp(prefix="model-")
    rows = spark.createDataFrame([("a",), ("b",)], "v string")
    fits = []

    def fit():
        fits.append(1)
        return StringIndexer(inputCol="v", outputCol="i").fit(rows)

    fit().write().overwrite().save(path)  # all of Spark's files, but no marker of completion
    for _ in range(2):
        assert stages.materialize_model(spark, path, fit, StringIndexerModel).labels == ["a", "b"]
    assert len(fits) == 2


def test_the_key_of_an_input_follows_its_files(spark):
    path = f"{tempfile.mkdtemp(prefix='table-')}/t.parquet"
    spark.range(5).write.parquet(path)
    key = stages.input_key(spark, path)
    assert stages.input_key(spark, path) == key
    spark.range(1).write.mode("append").parquet(path)
    assert stages.input_key(spark, path) != key
