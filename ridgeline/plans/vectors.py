"""Jobs over files of vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import cluster
from ..session import run_folder
from ..sources.files import read_vectors


def choose_cluster_count(spark: SparkSession, path: str, most: int = 10, out_dir: str | None = None) -> DataFrame:
    """Cluster the vectors of a text file into one to ``most`` clusters: k, n_points, cost. Saves the centres for each k."""
    out = run_folder(spark, "choose_cluster_count", out_dir)
    read_vectors(spark, path).write.parquet(f"{out}/points")
    points = spark.read.parquet(f"{out}/points")
    fits = cluster.nested_kmeans(points, "features", most)
    centres = [(k, i, [float(v) for v in c]) for k, (found, _) in enumerate(fits, 1) for i, c in enumerate(found)]
    spark.createDataFrame(centres, "k int, cluster int, centre array<double>").write.partitionBy("k").parquet(f"{out}/centres")
    n = points.count()
    return spark.createDataFrame([(k, n, float(cost)) for k, (_, cost) in enumerate(fits, 1)], "k int, n_points long, cost double")
