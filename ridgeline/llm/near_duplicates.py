"""Near-duplicate documents: one-permutation MinHash, banded buckets and star-shaped candidates.

One hash per shingle fills all bins of a signature; an empty bin borrows the value of a
bin that a fixed random order picks (optimal densification). Documents whose signatures
agree in a band share a bucket. A bucket links its members to one centre instead of to each
other, and only pairs whose full shingle sets are similar enough become links. Buckets
whose members still lie in several groups get another centre, so that no link is lost.
Before that, crowded ones lose the members that have too little in common with any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.llm.components import components
from ridgeline.llm.hashing import mix, shingles, text_slices
from ridgeline.llm.tables import bound_batches, columns_of, discard, documents, saved, split_by_id

_BINS = 128
_WIDTH = 4
_PARITY_BITS = 512
_RNG = np.random.default_rng(17)
#: For each bin, how early each other bin is asked for a value when the bin is empty.
_TURN = np.stack([_RNG.permutation(_BINS) for _ in range(_BINS)])
_FACTORS = _RNG.integers(1, 2**63, size=_WIDTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(sets: np.ndarray) -> np.ndarray:
    """Smallest value in each of the bins for one sorted array of distinct hashes."""
    bins = (sets >> np.uint64(57)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    full, out = bins[first], np.empty(_BINS, np.uint64)
    out[full] = sets[first]
    if len(full) < _BINS:
        empty = np.setdiff1d(np.arange(_BINS), full, assume_unique=True)
        out[empty] = out[full[_TURN[empty][:, full].argmin(axis=1)]]
    return out


def band_keys(sig: np.ndarray) -> np.ndarray:
    """One key for each band of four neighbouring bins."""
    return mix((sig.reshape(-1, _WIDTH) * _FACTORS).sum(axis=1, dtype=np.uint64) + np.arange(len(sig) // _WIDTH, dtype=np.uint64))


def parity(sets: np.ndarray) -> np.ndarray:
    """Whether an odd number of hashes falls on each of 512 places, as eight 64-bit values."""
    places = np.bincount((sets % np.uint64(_PARITY_BITS)).astype(np.int64), minlength=_PARITY_BITS)
    return np.packbits((places & 1).astype(np.uint8)).view(np.int64)


def _per_text(docs: DataFrame, schema: str, build, size: int) -> DataFrame:
    """Apply ``build`` to the sorted distinct shingle hashes of each text of ``docs`` (id, text)."""
    bound_batches(docs.sparkSession)

    def run(batches):
        for rows, buf, offsets in text_slices(batches):
            hashes, index, _, _ = shingles(buf, offsets, size)
            columns = build([np.unique(hashes[a:b]) for a, b in zip(index, index[1:])])
            yield pa.RecordBatch.from_arrays([rows.column(0), *columns.values()], names=["id", *columns])

    return docs.select("id", "text").mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, {schema}")


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def sketches(docs: DataFrame, size: int = 5) -> DataFrame:
    """(id, n_shingles, set_a, set_b, parity, bands): size, identity, parity and band keys of each text's shingle set."""

    def build(sets):
        return {
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "set_a": pa.array([int(_signed(s.sum(dtype=np.uint64, keepdims=True))[0]) for s in sets], pa.int64()),
            "set_b": pa.array([int(_signed(mix(s).sum(dtype=np.uint64, keepdims=True))[0]) for s in sets], pa.int64()),
            "parity": pa.array([parity(s) for s in sets], pa.list_(pa.int64())),
            "bands": pa.array([_signed(band_keys(signature(s))) if len(s) else [] for s in sets], pa.list_(pa.int64())),
        }

    return _per_text(docs, "n_shingles long, set_a long, set_b long, parity array<long>, bands array<long>", build, size)


def shingle_sets(docs: DataFrame, size: int = 5) -> DataFrame:
    """(id, shingles): the distinct shingle hashes of each text."""
    return _per_text(docs, "shingles array<long>",
                     lambda sets: {"shingles": pa.array([_signed(s) for s in sets], pa.list_(pa.int64()))}, size)


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those ``pairs`` (a, b) whose full sets reach ``percent`` of their union."""
    a, b = (sets.select(F.col("id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    both = pairs.join(b, "b").join(a, "a")
    common, total = F.size(F.array_intersect("set_a", "set_b")), F.size("set_a") + F.size("set_b")
    return both.where(100 * common >= percent * (total - common)).select("a", "b")


def _may_be_similar(pairs: DataFrame, about: DataFrame, percent: int) -> DataFrame:
    """Those ``pairs`` (a, b) whose sets can reach ``percent`` of their union, by their sizes and parities.

    Shingles common to both sets cancel out between their parities, so the bits that differ
    are at most the shingles that differ. No similar pair is lost.
    """
    for side in "ab":
        pairs = pairs.join(about.select(F.col("id").alias(side), F.struct("n", "parity").alias(f"of_{side}")), side)
    bits = [F.bit_count(F.col("of_a.parity")[i].bitwiseXOR(F.col("of_b.parity")[i])) for i in range(_PARITY_BITS // 64)]
    n_a, n_b = F.col("of_a.n"), F.col("of_b.n")
    differ = F.greatest(sum(bits[1:], bits[0]), F.abs(n_a - n_b))
    return pairs.where((100 + percent) * differ <= (100 - percent) * (n_a + n_b)).select("a", "b")


def _mixed(rows: DataFrame) -> DataFrame:
    """The rows of those buckets whose members lie in several groups; ``home`` is the group with the smallest id."""
    mixed = rows.groupBy("band").agg(F.min("component").alias("home"), F.max("component").alias("y")).where("home < y")
    return rows.drop("home").join(mixed.select("band", "home"), "band")


def _within_reach(a: str, b: str, percent: int, rare: Column | int = 0) -> Column:
    """Whether two sets can be similar that share ``rare`` shingles besides those counted as ``common`` in each."""
    most = F.least(F.col(f"{a}.common"), F.col(f"{b}.common")) + rare
    return (100 + percent) * most >= percent * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def _thinned(rows: DataFrame, about: DataFrame, sets: DataFrame, percent: int, crowd: int, rare: int = 48) -> tuple[DataFrame, DataFrame | None]:
    """``rows`` without members of crowded buckets that need not be compared there, and pairs (a, b) to compare instead.

    Two members may share a shingle that at most ``rare`` of the crowded documents have; these
    pairs are found by shingle, and listed if they share enough. Any others have only frequent
    shingles in common, whose number becomes ``common``: a member with too few of those for the
    smallest set of its bucket is similar to none. No similar pair is lost.
    """
    sized = rows.drop("n", "common").join(about.select("id", "n", F.col("n").alias("common")), "id")
    crowds = sized.groupBy("band").agg(F.count("*").alias("members"), F.min("n").alias("least")).where(F.col("members") > crowd)
    crowds = saved(crowds.drop("members"), "crowds")
    if crowds.isEmpty():
        discard(crowds)
        return rows, None
    inside = saved(sized.join(crowds, "band"), "crowded")
    parts = sets.join(inside.select("id", "component", "n").distinct(), "id").select("id", "component", "n", F.explode("shingles").alias("shingle"))
    seldom = parts.groupBy("shingle").agg(F.count("*").alias("holders")).where(F.col("holders") <= rare)
    seldom = saved(parts.join(seldom, "shingle"), "rare-shingles")
    own = saved(seldom.groupBy("id").agg(F.count("*").alias("seldom")), "rare-counts")
    common = F.col("n") - F.coalesce("seldom", F.lit(0))
    held = seldom.where("holders > 1").join(own, "id").select("shingle", F.struct("id", "component", "n", common.alias("common")).alias("a"))
    pairs = held.join(held.withColumnRenamed("a", "b"), "shingle").where("a.id < b.id and a.component <> b.component")
    pairs = pairs.groupBy("a", "b").agg(F.count("*").alias("shared")).where(_within_reach("a", "b", percent, F.col("shared")))
    pairs = saved(pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")), "pairs")
    other = F.greatest(F.col("least"), F.col("n") * percent / 100)
    able = inside.join(own, "id", "left").withColumn("common", common).where((100 + percent) * F.col("common") >= percent * (F.col("n") + other))
    left = saved(_mixed(sized.join(crowds, "band", "left_anti").select(sized.columns).union(able.select(sized.columns))), "buckets")
    discard(crowds, inside, seldom, own)
    return left, pairs


def near_duplicate_groups(docs: DataFrame, percent: int = 75, size: int = 5, crowd: int = 32) -> DataFrame:
    """Group the documents (id, text) whose shingle sets overlap by ``percent`` of their union.

    Returns (id, n_shingles, component) for each row with an id; component is the smallest
    id reachable over links. Texts without words are linked with nothing. Rows that repeat
    an id count as one document. Equal sets are represented by their smallest id, so a
    group of copies costs one row in the search however large it is. Buckets get one centre
    at first and sixteen times as many each time, until no link can be missing; those with
    more than ``crowd`` members are thinned out after the first. Members outside a bucket's
    home group become centres first, so that a large group is never compared with itself.
    """
    sketch = saved(sketches(docs.where("id is not null"), size), "sketches")
    key = ["set_a", "set_b", "n_shingles"]
    unique = sketch.where("n_shingles > 0").groupBy(key).agg(
        F.min("id").alias("rep"), F.first("parity").alias("parity"), F.first("bands").alias("bands"))
    members = unique.select(F.col("rep").alias("id"), F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    found = saved(members.join(shared, "band"), "buckets")
    weight = found.groupBy("id").agg(F.sum("members").alias("weight"))
    about = saved(unique.select(F.col("rep").alias("id"), F.col("n_shingles").alias("n"), "parity").join(weight, "id", "left_semi"), "parities")
    rows = found.drop("members").join(weight, "id").join(about.select("id", "n"), "id")
    rows = saved(rows.select("*", F.col("n").alias("common"), F.col("id").alias("component"), F.lit(None).cast(rows.schema["id"].dataType).alias("home")), "buckets")
    wanted = split_by_id(docs.select("id", "text"), about, "id")[0].join(about, "id", "left_semi").dropDuplicates(["id"])
    sets = saved(shingle_sets(wanted, size), "shingle-sets")
    discard(found)
    links, centres, others = None, 1, None
    while links is None or others is not None or not rows.isEmpty():
        order = Window.partitionBy("band").orderBy(F.col("component").eqNullSafe(F.col("home")), F.desc("weight"), F.hash("id"), "id")
        chosen = rows.withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= centres)
        chosen = saved(chosen.select("band", F.struct("id", "component", "n", "common").alias("c")), "centres")
        member = rows.select("band", F.struct("id", "component", "n", "common").alias("m"))
        pairs = member.join(chosen, "band").where((F.col("m.component") != F.col("c.component")) & _within_reach("m", "c", percent))
        pairs = pairs.select(F.least("m.id", "c.id").alias("a"), F.greatest("m.id", "c.id").alias("b"))
        pairs = (pairs if others is None else pairs.union(others)).distinct()
        found = saved(_similar(_may_be_similar(pairs, about, percent), sets, percent), "links")
        rest = rows.join(chosen.select("band", F.col("c.id").alias("id")), ["band", "id"], "left_anti")
        if links is None or not found.isEmpty():
            links = found if links is None else links.union(found)
            groups = components(links)
            rest = rest.drop("component").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
        rest = saved(_mixed(rest), "buckets")
        discard(rows, chosen)
        if others is not None:
            discard(others)
        rows, others = _thinned(rest, about, sets, percent, crowd) if centres == 1 else (rest, None)
        if rows is not rest:
            discard(rest)
        centres *= 16
    discard(rows, about, sets)
    groups = groups.withColumnRenamed("id", "rep")
    named = unique.drop("parity", "bands").join(groups, "rep", "left")
    return (sketch.drop("parity", "bands").join(named, key, "left")
            .select("id", "n_shingles", F.coalesce("component", "rep", "id").alias("component")))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: doc_id, n_shingles, component_id, kept.

    Kept is the document with the smallest doc_id of its group.
    """
    groups = near_duplicate_groups(documents(spark, base_dir).withColumnRenamed("doc_id", "id"))
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                         (F.col("id") == F.col("component")).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the smallest doc_id.

    Of rows that repeat a doc_id one stays. Rows without a doc_id stay as they are.
    """
    groups = saved(near_duplicate_groups(docs.select(F.col("doc_id").alias("id"), "text")), "groups")
    dropped = groups.where("id <> component").select(F.col("id").alias("doc_id")).distinct()
    repeated = groups.groupBy(F.col("id").alias("doc_id")).count().where("count > 1").select("doc_id")
    maybe, others = split_by_id(docs, dropped.union(repeated), "doc_id")
    kept = maybe.join(dropped, "doc_id", "left_anti").select(columns_of(docs))
    once = kept.join(repeated, "doc_id", "left_semi").select(columns_of(docs)).dropDuplicates(["doc_id"])
    return others.union(kept.join(repeated, "doc_id", "left_anti").select(columns_of(docs))).union(once)
