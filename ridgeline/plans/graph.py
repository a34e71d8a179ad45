"""Friend-graph jobs over adjacency lines (user_id, friends)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import graph as g
from ..operators.recommend import liked_by_friends
from ..session import run_folder
from ..sources.files import read_adjacency
from ..sources.tables import read_table
from .ratings import CLEAN_RATINGS_SQL, clean


def edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.undirected_edges(g.directed_pairs(read_table(spark, base_dir, "friend_lists")))


def friend_edges(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per undirected friendship, noting pairs listed by one side only; written as a table."""
    out = run_folder(spark, "friend_edges", out_dir)
    edges(spark, base_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


_EDGES_SQL = """
d AS (SELECT DISTINCT user_id AS s, f AS t FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
      WHERE f IS NOT NULL AND user_id <> f),
u AS (SELECT s AS x, t AS y FROM d UNION SELECT t, s FROM d),
e AS (SELECT x AS a, y AS b FROM u WHERE x < y)
"""

FRIEND_EDGES_SQL = f"""
WITH {_EDGES_SQL}
SELECT a AS user_a, b AS user_b,
  CASE WHEN EXISTS (SELECT 1 FROM d WHERE d.s = e.a AND d.t = e.b) AND EXISTS (SELECT 1 FROM d WHERE d.s = e.b AND d.t = e.a)
       THEN 'both' ELSE 'one' END AS listed_by
FROM e
"""


def mutual_friends(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """For each pair of friends, the sorted list of their common friends; also written as text lines."""
    out = run_folder(spark, "mutual_friends", out_dir)
    # the edge table feeds several branches (degrees, pivots, adjacency), so it is written
    # once and read back instead of re-deriving it from the adjacency lines in each branch
    edges(spark, base_dir).write.mode("overwrite").parquet(f"{out}/edges")
    g.common_friends(spark.read.parquet(f"{out}/edges")).write.mode("overwrite").parquet(f"{out}/pairs")
    result = spark.read.parquet(f"{out}/pairs")
    result.select(
        F.concat_ws("\t", F.concat_ws(",", "user_a", "user_b"), F.array_join(F.col("common").cast("array<string>"), ","))
    ).write.mode("overwrite").text(f"{out}/lines")
    return result


MUTUAL_FRIENDS_SQL = f"""
WITH {_EDGES_SQL},
c AS (SELECT e.a, e.b, n1.y AS c FROM e JOIN u n1 ON n1.x = e.a JOIN u n2 ON n2.x = e.b AND n2.y = n1.y)
SELECT e.a AS user_a, e.b AS user_b,
       coalesce(list_sort(list(c.c) FILTER (WHERE c.c IS NOT NULL)), []) AS common,
       CAST(count(c.c) AS INTEGER) AS n_common
FROM e LEFT JOIN c USING (a, b) GROUP BY e.a, e.b
"""


def friend_suggestions(spark: SparkSession, lines_path: str, out_dir: str | None = None) -> DataFrame:
    """People each user may know, from text lines 'user friend friend ...'; written as a table."""
    out = run_folder(spark, "friend_suggestions", out_dir)
    lines = read_adjacency(spark, lines_path).select(
        F.col("user_id").cast("bigint").alias("user_id"), F.col("friends").cast("array<bigint>").alias("friends"))
    g.undirected_edges(g.directed_pairs(lines)).write.mode("overwrite").parquet(f"{out}/edges")
    g.suggested_friends(spark.read.parquet(f"{out}/edges")).write.mode("overwrite").parquet(f"{out}/suggestions")
    return spark.read.parquet(f"{out}/suggestions")


def friends_favourites(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """For each user, the ten items they have not rated that the most of their friends like, written as a table."""
    out = run_folder(spark, "friends_favourites", out_dir)
    found = liked_by_friends(g.neighbours(edges(spark, base_dir).checkpoint()), clean(spark, base_dir).checkpoint())
    titles = read_table(spark, base_dir, "catalog_items").select("item_id", "title")
    found.join(titles, "item_id").select("user_id", "rank", "item_id", "title", "n_friends").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


FRIENDS_FAVOURITES_SQL = f"""
WITH e AS ({FRIEND_EDGES_SQL}), c AS ({CLEAN_RATINGS_SQL}),
f AS (SELECT user_a AS user_id, user_b AS friend FROM e UNION ALL SELECT user_b, user_a FROM e),
n AS (SELECT f.user_id, c.item_id, count(*) AS n_friends FROM f JOIN c ON c.user_id = f.friend AND c.rating >= 4
      WHERE NOT EXISTS (SELECT 1 FROM c own WHERE own.user_id = f.user_id AND own.item_id = c.item_id)
      GROUP BY f.user_id, c.item_id HAVING count(*) >= 2)
SELECT n.user_id, CAST(row_number() OVER (PARTITION BY n.user_id ORDER BY n_friends DESC, n.item_id) AS INTEGER) AS rank, n.item_id, title, n_friends
FROM n JOIN catalog_items i ON i.item_id = n.item_id QUALIFY rank <= 10
"""
