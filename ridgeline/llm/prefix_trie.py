"""A prefix trie of conversations: what a cache of shared beginnings would save.

Turns are hashed in blocks of fixed length. Conversations are first grouped by the digests of
successive blocks, so copies and shared beginnings cost one row per block however many there
are. Single turns are looked at only inside blocks where siblings diverge; in all other
blocks each turn has the members of the whole block.

Everything a node reports is a sum over its members. A conversation owns the nodes of which
it is the smallest member, which are its last ones: the words of its turns before them are
what it could take from others.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.llm.ranks import sized_text
from ridgeline.llm.tables import saved

_BLOCK = 4
_WORD = r"[^\x20\x09-\x0D]+"
_NODE = ["depth", "h1", "h2"]
_START = ["block", "from1", "from2"]


def _xor(turns: Column, lane: str) -> Column:
    return F.aggregate(turns, F.lit(0).cast("long"), lambda h, t: h.bitwiseXOR(t[lane]))


def _words(turns: Column) -> Column:
    return F.aggregate(turns, F.lit(0).cast("long"), lambda n, t: n + t["words"])


def turn_blocks(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Blocks (conv_id, block, turns, last, from1, from2, to1, to2) of the conversations' hashed turns.

    ``from`` and ``to`` identify the turns before the block's first and up to its last one:
    two 64-bit values each, which combine the hashes of place and content of every turn. A
    conversation of ``ids`` without turns has one empty block.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(sized_text(role), text).cast("binary"), 256)
    slim = turns.where("conv_id is not null").select(
        "conv_id", "turn", digest.alias("digest"), F.regexp_count(text, F.lit(_WORD)).cast("long").alias("words"))
    own = Window.partitionBy("conv_id")
    slim = slim.withColumn("at", (F.row_number().over(own.orderBy(F.asc_nulls_first("turn"), "digest")) - 1).cast("long"))
    turn = F.struct("at", F.xxhash64(F.lit(1), "at", "digest").alias("h1"), F.xxhash64("digest", "at", F.lit(2)).alias("h2"), "words")
    blocks = slim.groupBy("conv_id", F.floor(F.col("at") / _BLOCK).cast("long").alias("block")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    if ids is not None:
        bare = ids.select("conv_id").where("conv_id is not null").distinct().join(turns.select("conv_id").distinct(), "conv_id", "left_anti")
        blocks = blocks.union(bare.select("conv_id", F.lit(0).cast("long"), F.array().cast(blocks.schema["turns"].dataType)))
    upto = own.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    blocks = blocks.withColumns({"x1": _xor(F.col("turns"), "h1"), "x2": _xor(F.col("turns"), "h2")})
    blocks = blocks.withColumns({"to1": F.bit_xor("x1").over(upto), "to2": F.bit_xor("x2").over(upto), "last": F.col("block") == F.max("block").over(own)})
    return blocks.select("conv_id", "block", "turns", "last", F.col("to1").bitwiseXOR(F.col("x1")).alias("from1"),
                         F.col("to2").bitwiseXOR(F.col("x2")).alias("from2"), "to1", "to2")


def _grouped(blocks: DataFrame) -> DataFrame:
    """One row for each distinct block, with what its members add up to."""
    return blocks.groupBy(*_START, "to1", "to2").agg(
        F.count("*").alias("n"), F.min("conv_id").alias("low"), F.count_if("last").alias("ends"), F.first("turns").alias("turns"),
        F.min_by("since", "conv_id").alias("since"), F.sum("beyond").alias("beyond"), F.count_if("leaf").alias("leaves"))


def _nodes(groups: DataFrame, split: DataFrame) -> DataFrame:
    """The trie's nodes, from distinct blocks and the places (block, from1, from2) where several follow.

    Only where blocks are split do their turns need grouping.
    """
    def node(i: Column) -> Column:
        before, rest = F.slice("turns", 1, i), F.slice("turns", F.greatest(i, F.lit(1)), _BLOCK)
        parent = F.slice("turns", 1, F.greatest(i - 1, F.lit(0)))
        owned = F.filter(rest, lambda t: t["at"] + 1 >= F.col("since"))
        return F.struct(
            (F.col("block") * _BLOCK + i).alias("depth"), *[F.col(f"from{k}").bitwiseXOR(_xor(before, f"h{k}")).alias(f"h{k}") for k in (1, 2)],
            *[F.col(f"from{k}").bitwiseXOR(_xor(parent, f"h{k}")).alias(f"p{k}") for k in (1, 2)],
            F.when(i == F.size("turns"), F.col("ends")).otherwise(F.lit(0)).alias("ends"),
            (F.col("n") * _words(rest) - _words(owned) + F.col("beyond")).alias("saved"))

    steps = F.transform(F.sequence(F.when(F.col("block") == 0, 0).otherwise(1), F.size("turns")), node)
    rows = groups.join(split.withColumn("split", F.lit(True)), _START, "left").select("split", "n", "low", "leaves", F.explode(steps).alias("node"))
    rows = rows.select("split", "node.*", "n", "low", "leaves")
    joined = rows.where("split").groupBy(*_NODE, "p1", "p2").agg(*[F.sum(c).alias(c) for c in ("ends", "saved", "n")], F.min("low").alias("low"), F.sum("leaves").alias("leaves"))
    return rows.where("split is null").drop("split").union(joined)


def _hashed_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of each node's rows in ``ends`` (depth, h1, h2, conv_id).

    Ids are joined in pieces of up to 65,536, and a node's pieces pass through one hash in turn.
    """
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string"))
    pieces = ends.groupBy(*_NODE, F.shiftright("conv_id", 16).alias("piece")).agg(F.array_join(ids, ",").alias("ids"))

    def run(batches):
        node, state = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in (*_NODE, "ids"))):
                if key == node:
                    state.update(b",")
                else:
                    done += [(*node, state.hexdigest())] if node else []
                    node, state = key, hashlib.sha256()
                state.update(ids.encode())
            yield rows(done)
        if node:
            yield rows([(*node, state.hexdigest())])

    def rows(done):
        columns = list(zip(*done)) or [()] * 4
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())], names=[*_NODE, "ends_sha256"])

    return pieces.repartition(*_NODE).sortWithinPartitions(*_NODE, "piece").drop("piece").mapInArrow(run, "depth long, h1 long, h2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    ``ids`` may name conversations that have no turns. Turns follow each other by number, null
    first, and equal numbers in order of their hashes; a null role or text is empty. Rows
    without a conv_id belong to no conversation. No conversation, no row.

    Returns conv_id (the smallest member: a conversation that begins so), depth (turns),
    parent_conv_id (null at the root), n_convs (members), n_children, n_leaves (nodes below
    without children, itself included), saved_tokens (words that members needn't process again
    when the node and all below are cached) and ends_sha256 (of the ids of the conversations
    that end here).
    """
    blocks = saved(turn_blocks(turns, ids), "turn-blocks")
    unknown = {"since": F.lit(None).cast("long"), "beyond": F.lit(0).cast("long"), "leaf": F.lit(False)}
    groups = saved(_grouped(blocks.withColumns(unknown)), "distinct-blocks")
    split = saved(groups.groupBy(*_START).count().where("count > 1").drop("count"), "split-blocks")
    owners = _nodes(groups, split).groupBy(F.col("low").alias("conv_id")).agg(
        F.min("depth").alias("since"), F.max_by(F.col("n") == F.col("ends"), "depth").alias("leaf"))
    new = F.filter("turns", lambda t: F.col("since").isNull() | (t["at"] + 1 < F.col("since")))
    later = Window.partitionBy("conv_id").orderBy("block").rowsBetween(1, Window.unboundedFollowing)
    known = blocks.join(owners, "conv_id", "left").withColumn("beyond", F.coalesce(F.sum(_words(new)).over(later), F.lit(0)))
    nodes = saved(_nodes(_grouped(known), split), "trie-nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("h1").alias("p1"), F.col("h2").alias("p2"), F.col("low").alias("parent_conv_id"))
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("p1").alias("h1"), F.col("p2").alias("h2")).agg(F.count("*").alias("n_children"))
    ends = blocks.where("last").select((F.col("block") * _BLOCK + F.size("turns")).alias("depth"), F.col("to1").alias("h1"), F.col("to2").alias("h2"), "conv_id")
    rows = nodes.join(children, _NODE, "left").join(_hashed_ids(ends), _NODE, "left").join(parents, ["depth", "p1", "p2"], "left")
    return rows.select(
        F.col("low").alias("conv_id"), "depth", "parent_conv_id", F.col("n").alias("n_convs"), F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
