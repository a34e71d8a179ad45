"""Friend graphs: undirected edges from adjacency lines and common friends of each pair.

Common friends are listed without copying a neighbour list per edge: each edge
takes candidates only from its endpoint of lower degree, and every candidate is
checked against the other endpoint by a join. The work per edge is bounded by the
smaller degree, so a hub with millions of friends costs no more than its partners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .pairs import pairs_within


def directed_pairs(lines: DataFrame, user: str = "user_id", friends: str = "friends") -> DataFrame:
    """(src, dst) for every friend listed on a line, self-pairs dropped (repeats kept)."""
    return (
        lines.select(F.col(user).alias("src"), F.explode(friends).alias("dst"))
        .where(F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    )


def undirected_edges(pairs: DataFrame) -> DataFrame:
    """One row per friendship: user_a < user_b and listed_by 'both' or 'one'."""
    a, b = F.least("src", "dst"), F.greatest("src", "dst")
    return (
        pairs.groupBy(a.alias("user_a"), b.alias("user_b"))
        .agg(F.max(F.col("src") < F.col("dst")).alias("_ab"), F.max(F.col("src") > F.col("dst")).alias("_ba"))
        .select("user_a", "user_b", F.when(F.col("_ab") & F.col("_ba"), "both").otherwise("one").alias("listed_by"))
    )


def neighbours(edges: DataFrame) -> DataFrame:
    """Symmetric adjacency (x, y) of an undirected edge table."""
    return edges.select(F.col("user_a").alias("x"), F.col("user_b").alias("y")).unionByName(
        edges.select(F.col("user_b").alias("x"), F.col("user_a").alias("y"))
    )


def common_friends(edges: DataFrame) -> DataFrame:
    """For every edge (user_a, user_b): common, the ascending common friends, and n_common."""
    adj = neighbours(edges)
    deg = adj.groupBy("x").agg(F.count(F.lit(1)).alias("d"))
    e = (
        edges.select("user_a", "user_b")
        .join(deg.select(F.col("x").alias("user_a"), F.col("d").alias("da")), "user_a")
        .join(deg.select(F.col("x").alias("user_b"), F.col("d").alias("db")), "user_b")
    )
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("user_a") < F.col("user_b")))
    e = e.select(
        "user_a", "user_b",
        F.when(a_first, F.col("user_a")).otherwise(F.col("user_b")).alias("x"),
        F.when(a_first, F.col("user_b")).otherwise(F.col("user_a")).alias("other"),
    )
    cand = e.join(adj, "x").where(F.col("y") != F.col("other"))
    hits = cand.join(
        adj.select(F.col("x").alias("other"), F.col("y")), ["other", "y"], "left_semi"
    )
    lists = hits.groupBy("user_a", "user_b").agg(F.array_sort(F.collect_list("y")).alias("common"))
    return (
        edges.select("user_a", "user_b")
        .join(lists, ["user_a", "user_b"], "left")
        .select(
            "user_a", "user_b",
            F.coalesce(F.col("common"), F.array().cast("array<bigint>")).alias("common"),
        )
        .withColumn("n_common", F.size("common").cast("int"))
    )


def suggested_friends(edges: DataFrame, k: int = 10, least: int = 2, hub: int = 1000) -> DataFrame:
    """For each user the ``k`` non-friends with the most common friends: user_id, rank, suggested_id, n_common.

    Candidates have ``least`` (two or more) common friends; ties go to the smaller id. The pairs
    of a user's friends are counted one by one only for users with up to ``hub`` friends. Two
    people who both know a hub need another common friend: either an ordinary user, who
    yields the pair, or a second hub, so that only people who know the same two hubs are
    paired. Hubs are then counted by comparing the short lists of hubs that both know.
    """
    if least < 2:
        raise ValueError("candidates need at least two common friends")
    adj = neighbours(edges)
    hubs = adj.groupBy("x").count().where(F.col("count") > hub).select("x")
    known = adj.join(hubs, "x", "left_semi").groupBy(F.col("y").alias("user")).agg(F.sort_array(F.collect_list("x")).alias("hubs")).checkpoint()
    shared = known.where(F.size("hubs") > 1).select(F.col("user").alias("y"), F.posexplode("hubs").alias("i", "x"), "hubs").select(
        "x", F.explode(F.slice("hubs", F.col("i") + 2, F.size("hubs"))).alias("other"), "y")
    ordinary = pairs_within(adj.join(hubs, "x", "left_anti"), ["x"], "y").select("a", "b", F.lit(1).alias("n"))
    by_hubs = pairs_within(shared, ["x", "other"], "y").select("a", "b", F.lit(0).alias("n"))
    counts = ordinary.union(by_hubs).groupBy(F.col("a.y").alias("user_a"), F.col("b.y").alias("user_b")).agg(F.sum("n").alias("n"))
    for side in ("a", "b"):
        counts = counts.join(known.select(F.col("user").alias(f"user_{side}"), F.col("hubs").alias(f"hubs_{side}")), f"user_{side}", "left")
    both = F.coalesce(F.size(F.array_intersect("hubs_a", "hubs_b")), F.lit(0))
    pairs = counts.select("user_a", "user_b", (F.col("n") + F.greatest(both, F.lit(0))).alias("n_common")).where(F.col("n_common") >= least)
    pairs = pairs.join(edges, ["user_a", "user_b"], "left_anti").checkpoint()
    each = pairs.select(F.col("user_a").alias("user_id"), F.col("user_b").alias("suggested_id"), "n_common").union(
        pairs.select("user_b", "user_a", "n_common"))
    order = Window.partitionBy("user_id").orderBy(F.desc("n_common"), "suggested_id")
    return each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("user_id", "rank", "suggested_id", "n_common")
