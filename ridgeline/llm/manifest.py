"""A Merkle manifest: one hash for a whole dataset, and proofs that single rows belong to it.

Rows are the leaves of a tree per source, and the sources' roots are the leaves of a last
tree. At each level up to sixteen neighbours form a run. Lag and lead columns at fixed
offsets, masked by the row's slot in its run and the run's length, bring each node its
siblings, and the first node of a run hashes the run into their parent. No run is larger
than sixteen rows, so a source of any size spreads over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.llm.ranks import ranked, sized_text
from ridgeline.llm.tables import saved

_FAN = 16
_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def _no_steps() -> Column:
    return F.array().cast("array<struct<left:string,right:string>>")


def leaf_hash(columns: list[str | Column] | tuple[str | Column, ...] = _COLUMNS) -> Column:
    """SHA-256 of a row's ``columns``, each with its length, so that no two rows look alike."""
    return F.sha2(F.concat(*[sized_text(F.col(c) if isinstance(c, str) else c) for c in columns]).cast("binary"), 256)


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Nodes (tree, pos, n, hash) with their run, their slot in it and the hashes left and right of them there."""
    nodes = nodes.withColumns({"run": F.shiftright("pos", 4), "slot": F.col("pos") % _FAN})
    order = Window.partitionBy("tree", "run").orderBy("pos")
    before = F.array(*[F.lag("hash", k).over(order) for k in range(_FAN - 1, 0, -1)])
    after = F.array(*[F.lead("hash", k).over(order) for k in range(1, _FAN)])
    length = F.least(F.lit(_FAN), F.col("n") - F.col("run") * _FAN)
    left = F.slice(before, (_FAN - F.col("slot")).cast("int"), F.col("slot").cast("int"))
    right = F.slice(after, 1, (length - F.col("slot") - 1).cast("int"))
    return nodes.withColumns({"left": F.array_join(left, ""), "right": F.array_join(right, "")}).drop("pos")


def _levels(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels of the trees of ``leaves`` (tree, pos, n, hash), from the leaves up, and the tops (tree, hash).

    A lone leaf is its own top.
    """
    most, levels, level = leaves.agg(F.max("n")).first()[0] or 0, [], leaves
    while most > 1:
        levels.append(_with_siblings(level))
        parent = F.when(F.col("n") > 1, F.sha2(F.concat("hash", "right").cast("binary"), 256)).otherwise(F.col("hash"))
        level = saved(levels[-1].where("slot = 0").select(
            "tree", F.col("run").alias("pos"), F.ceil(F.col("n") / _FAN).alias("n"), parent.alias("hash")), "tree-level")
        most = -(-most // _FAN)
    return levels or [_with_siblings(leaves)], level.select("tree", "hash")


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with what ``tops`` (tree, steps, ...) holds, and the steps from the top extended down to them."""
    own = F.when(F.col("n") > 1, F.array(F.struct("left", "right"))).otherwise(_no_steps())
    paths = tops.withColumn("run", F.lit(0).cast("long"))
    for level in levels[:0:-1]:
        nodes = level.select("tree", "run", "slot", "n", "left", "right")
        paths = nodes.join(paths, ["tree", "run"]).withColumns({"steps": F.concat(own, "steps"), "run": F.col("run") * _FAN + F.col("slot")})
        paths = paths.select(*tops.columns, "run")
    return levels[0].join(paths, ["tree", "run"]).withColumn("steps", F.concat(own, "steps"))


def manifest(docs: DataFrame, columns: list[str] | tuple[str, ...] = _COLUMNS, source: str = "source", key: str = "doc_id",
             keep: tuple[str, ...] = ()) -> DataFrame:
    """A proof for each row of ``docs``: key, leaf, subroot, root and steps, beside the columns to ``keep``.

    ``leaf`` hashes the row's ``columns``, ``subroot`` the rows of its source in order of
    ``key``, ``root`` the sources in order of their names, null first. ``steps`` are the
    sibling hashes from the leaf to the root, which ``folded`` needs. Nulls in any column are
    told from empty values; rows with equal keys follow each other in order of their hashes.
    An empty table has no root and gives no row. Other columns change nothing.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), named.alias("tree"), leaf_hash(columns).alias("hash"), F.struct(F.lit(0), *keep).alias("kept"))
    levels, tops = _levels(ranked(saved(rows, "leaves"), "tree", ["key", "hash"]))
    tops = tops.select(F.lit(0).alias("all"), F.col("tree").alias("source"), "hash")
    upper, root = _levels(ranked(tops, "all", ["source"]).withColumnRenamed("all", "tree"))
    root = root.select("tree", F.col("hash").alias("root"), _no_steps().alias("steps"))
    tops = _descend(upper, root).select(F.col("source").alias("tree"), F.col("hash").alias("subroot"), "root", "steps")
    return _descend(levels, tops).select(F.col("key").alias(key), F.col("hash").alias("leaf"), "subroot", "root", "steps",
                                         *[F.col("kept")[c].alias(c) for c in keep])


def folded(leaf: Column, steps: Column) -> Column:
    """The root that ``leaf`` leads to along the siblings of ``steps``."""
    return F.aggregate(steps, leaf, lambda h, s: F.sha2(F.concat(s["left"], h, s["right"]).cast("binary"), 256))


def proof_hash(steps: Column) -> Column:
    """One hash for all siblings of a proof, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["left"], s["right"])), "").cast("binary"), 256)
