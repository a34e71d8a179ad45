"""Nearest-centre assignment, centroids, Lloyd refinement and k-means fits over DataFrames.

Centres are few (k rows), so they travel inside the query as a literal array and
assignment is a native expression per point: no join, no Python per row. Points
stay distributed; each Lloyd iteration is one aggregation whose k result rows come
back to the driver to form the next literal.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def squared_distance(a: Column, b: Column) -> Column:
    """Squared Euclidean distance of two equally long double arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v)


def nearest(point: Column, centres: Sequence[Sequence[float]]) -> Column:
    """Struct (cluster, distance) of the nearest centre to an array point; ties go to the lowest cluster."""
    lit_centres = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    scored = F.transform(lit_centres, lambda c, i: F.struct(squared_distance(point, c).alias("distance"), i.alias("cluster")))
    best = F.array_min(scored)
    return F.struct(best["cluster"].cast("int").alias("cluster"), best["distance"].alias("distance"))


def nearest_1d(x: Column, centres: Sequence[float]) -> Column:
    """Struct (cluster, distance) of the nearest scalar centre; ties go to the lowest cluster."""
    lit_centres = F.array(*[F.lit(float(c)) for c in centres])
    scored = F.transform(lit_centres, lambda c, i: F.struct(((x - c) * (x - c)).alias("distance"), i.alias("cluster")))
    best = F.array_min(scored)
    return F.struct(best["cluster"].cast("int").alias("cluster"), best["distance"].alias("distance"))


def centroids_1d(points: DataFrame, value: str, centres: Sequence[float],
                 weight: str | None = None) -> dict[int, tuple[int, float, float]]:
    """Per cluster with points: (size, mean, cost) of the scalar points nearest each centre.

    With ``weight``, each row stands for that many equal points (see ``value_counts``).
    """
    w = F.col(weight) if weight else F.lit(1)
    a = points.select(F.col(value).alias("x"), w.alias("w"), nearest_1d(F.col(value), centres).alias("n"))
    rows = a.groupBy("n.cluster").agg(
        F.sum("w").alias("size"), (F.sum(F.col("x") * F.col("w")) / F.sum("w")).alias("mean"),
        F.sum(F.col("n.distance") * F.col("w")).alias("cost"),
    ).collect()
    return {r["cluster"]: (int(r["size"]), r["mean"], r["cost"]) for r in rows}


def value_counts(points: DataFrame, value: str) -> DataFrame:
    """value, w: distinct scalar values with their multiplicity.

    Scalar readings repeat heavily (heart rates come in small steps), so Lloyd
    iterations over this table do the same work as over the points at a fraction of
    the rows; with all values distinct it is the point table itself.
    """
    return points.groupBy(value).agg(F.count(F.lit(1)).alias("w"))


def centre_shift(old: Sequence[float], new: Sequence[float]) -> float:
    """Sum over old centres of the squared distance to the nearest new centre."""
    return float(sum(min((o - n) ** 2 for n in new) for o in old))


def refine_centres_1d(points: DataFrame, value: str, initial: Sequence[float], max_iter: int = 50,
                      tol: float = 1e-9, weight: str | None = None) -> tuple[list[float], dict[int, tuple[int, float, float]], int]:
    """Lloyd iterations from ``initial``: (centres, last assignment stats, iterations performed).

    Each iteration assigns points to the nearest centre (ties to the lowest id) and moves
    every centre to the mean of its points; a centre without points keeps its value.
    Stops after an iteration whose shift is at most ``tol``, or after ``max_iter``.
    """
    centres = [float(c) for c in initial]
    stats: dict[int, tuple[int, float, float]] = {}
    done = 0
    for _ in range(max_iter):
        stats = centroids_1d(points, value, centres, weight)
        new = [stats[i][1] if i in stats else centres[i] for i in range(len(centres))]
        shift = centre_shift(centres, new)
        centres = new
        done += 1
        if shift <= tol:
            break
    return centres, stats, done


def fit_kmeans(points: DataFrame, features: str, k: int, max_iter: int, seed: int = 1, weight: str | None = None):
    """Spark ML k-means over an array<double> column (rows optionally weighted); returns the fitted model."""
    cols = [array_to_vector(F.col(features)).alias("features")] + ([F.col(weight).cast("double").alias("w")] if weight else [])
    km = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features")
    if weight:
        km = km.setWeightCol("w")
    return km.fit(points.select(*cols))


def vector_of(*cols: str) -> VectorAssembler:
    return VectorAssembler(inputCols=list(cols), outputCol="features", handleInvalid="error")


def nearest_by_rows(centres: np.ndarray):
    """A function of an array column: struct (cluster, distance) of the nearest of ``centres``, found for many rows at once."""
    @F.pandas_udf("cluster int, distance double")
    def nearest_of(points: pd.Series) -> pd.DataFrame:
        x = np.stack(points.to_numpy())
        distance = np.stack([((x - c) ** 2).sum(axis=1) for c in centres], axis=1)
        return pd.DataFrame({"cluster": distance.argmin(axis=1).astype(np.int32), "distance": distance.min(axis=1)})

    return nearest_of


def nested_kmeans(points: DataFrame, features: str, most: int, max_iter: int = 50, gain: float = 1e-3) -> list[tuple[np.ndarray, float]]:
    """(centres, cost) for 1 to ``most`` clusters of the equally long arrays in ``features``.

    One cluster has the mean of all points. Each further fit starts from the centres before it
    and the point farthest from them, so that cost never rises with the number of clusters. A
    fit ends when an iteration saves less than ``gain`` of the cost, or after ``max_iter``. Only
    sums per cluster and dimension leave the tasks. Without points there are no fits.
    """
    first = points.select(F.size(features)).first()
    if first is None:
        return []
    x = F.col(features)
    means = [F.avg(x[i]) for i in range(first[0])]

    def assigned(centres: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
        """Means of the clusters, the cost of ``centres`` and the point farthest from them."""
        near = points.select(features, nearest_by_rows(centres)(x).alias("near"))
        rows = near.groupBy("near.cluster").agg(
            F.sum("near.distance").alias("cost"), F.max(F.struct("near.distance", features)).alias("far"), F.array(*means).alias("mean")).collect()
        moved = centres.copy()
        for r in rows:
            moved[r["cluster"]] = r["mean"]
        return moved, sum(r["cost"] for r in rows), np.array(max(tuple(r["far"]) for r in rows)[1])

    centres = np.array([points.agg(F.array(*means)).first()[0]])
    fits: list[tuple[np.ndarray, float]] = []
    while len(fits) < most:
        moved, cost, far = assigned(centres)
        for _ in range(max_iter if len(centres) > 1 else 0):
            after, lower, farther = assigned(moved)
            if lower > cost:
                break
            done = cost - lower <= gain * cost
            centres, moved, cost, far = moved, after, lower, farther
            if done:
                break
        fits.append((centres, cost))
        centres = np.vstack([centres, far])
    return fits
