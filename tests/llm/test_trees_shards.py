import random
from collections import Counter, defaultdict

import plain_trees as plain
from pyspark.sql import functions as F

from ridgeline.llm.manifest import folded, leaf_hash, manifest
from ridgeline.llm.prefix_trie import prefix_trie
from ridgeline.llm.shards import balanced_shards, splitters, write_shards


def test_manifest_equals_plain_trees_with_odd_rows(spark):
    rows = [(i, "big", "x" * (i % 7)) for i in range(300)] + [(i, "run", None) for i in range(17)]
    rows += [(1, None, "a"), (None, None, "b"), (5, "", ""), (5, "", ""), (5, "", "other"), (9, "é", "ß" * 5000), (7, "one", "1:a")]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, source string, text string, hash string").repartition(5)
    got = manifest(docs, ["doc_id", "source", "text"], keep=("hash",)).collect()
    want = plain.manifest([(k, s, (k, s, t)) for k, s, t in rows])
    shape = lambda r: (repr(r[0]), *r[1:4], [tuple(s) for s in r[4]])
    assert sorted(map(shape, got)) == sorted(map(shape, want))
    assert {r["hash"] for r in got} == {"extra"}


def test_proofs_fail_for_changed_rows_only(spark):
    docs = spark.createDataFrame([(i, "s", f"Text {i}") for i in range(40)], "doc_id long, source string, text string")
    now = docs.withColumn("now", leaf_hash(["doc_id", F.when(F.col("doc_id") == 7, F.lower("text")).otherwise(F.col("text"))]))
    proofs = manifest(now, ["doc_id", "text"], keep=("now",))
    bad = proofs.where(folded(F.col("now"), F.col("steps")) != F.col("root"))
    assert [r.doc_id for r in bad.collect()] == [7]


def test_manifest_of_one_row_and_of_none(spark):
    docs = spark.createDataFrame([(1, None, None)], "doc_id long, source string, text string")
    row = manifest(docs, ["doc_id", "text"]).first()
    assert row.leaf == row.subroot == row.root == plain.sha("1:1-") and row.steps == []
    assert manifest(docs.where("false"), ["doc_id", "text"]).count() == 0


def test_trie_equals_plain_trie(spark):
    # made-up chat turns: shared beginnings, copies, one conversation within another, and a long one
    rng = random.Random(4)
    start = [("user", "hello there"), ("assistant", ""), ("user", "a b  c"), ("user", "x"), ("assistant", "one two")]
    convs = {c: start[: rng.randint(0, 5)] + [("user", rng.choice("pqr"))] * rng.randint(0, 6) for c in range(60)}
    convs |= {70000 + c: start * 3 for c in range(9)} | {100: start * 40, 101: [], -5: [("", "")]}
    rows = [(c, i, r or None, t or None, "extra", 0) for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", "", 0)], "conv_id long, turn long, role string, text string, block string, n int")
    ids = spark.createDataFrame([(c,) for c in convs] + [(None,), (101,)], "conv_id long")
    got = [tuple(r) for r in prefix_trie(turns.repartition(4), ids).collect()]
    assert len(got) == len(set(got)) and set(got) == plain.trie(convs)


def test_trie_of_turnless_conversations_and_of_none(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(3,), (2,)], "conv_id long")
    assert {tuple(r) for r in prefix_trie(none, ids).collect()} == plain.trie({2: [], 3: []})
    assert prefix_trie(none).count() == 0


def test_turns_without_a_number_come_first(spark):
    turns = spark.createDataFrame([(1, 0, "user", "b"), (1, None, "user", "a"), (2, 5, "user", "a")], "conv_id long, turn long, role string, text string")
    assert {tuple(r) for r in prefix_trie(turns).collect()} == plain.trie({1: [("user", "a"), ("user", "b")], 2: [("user", "a")]})


def _laws(rows, texts, shards):
    assert Counter((r.doc_id, r["size"]) for r in rows) == Counter((i, len((t or "").encode()) + 1) for i, t in texts)
    slots, sizes = defaultdict(list), Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    mean, largest = sum(sizes.values()) / shards, max(r["size"] for r in rows)
    assert all(abs(sizes[k] - mean) <= largest for k in range(shards))


def test_shards_are_balanced_with_a_third_of_copies(spark):
    rng = random.Random(2)
    texts = [(i, "copy of one text " * 9) for i in range(400)] + [(i, "é" * int(rng.paretovariate(1.1) * 20)) for i in range(400, 1200)]
    texts += [(None, "no id"), (None, None), (5, ""), (5, ""), (6, None)] + [(8, "repeated row")] * 50
    docs = spark.createDataFrame([(*t, "x", 1) for t in texts], "doc_id long, text string, shard string, size int").repartition(6)
    _laws(balanced_shards(docs, 8).collect(), texts, 8)
    kept = balanced_shards(docs, 3, keep=("text",)).collect()
    assert Counter(r.text for r in kept) == Counter(t for _, t in texts)


def test_written_shards_hold_all_texts_in_order(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(100)], "doc_id long, text string")
    back = write_shards(docs, f"{tmp_path}/shards", 4)
    assert {(r.doc_id, r.text) for r in back.collect()} == {(i, f"text {i}") for i in range(100)}
    assert balanced_shards(docs.where("false")).count() == 0


def test_overfull_ranges_are_subdivided(spark):
    rows = spark.createDataFrame([(float(i), i, 10) for i in range(2000)] + [(5.5, 1, 900)], "key double, doc_id long, size long")
    bounds, totals = splitters(rows, 100.0)
    assert len(bounds) > 50 and sum(b for _, b in totals) == 20900
    assert sum(b > 200 for _, b in totals) <= 1  # that of the one large document
