"""Suggestions from pairs within groups: friends of friends, items rated alike, and popular items not yet seen."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridgeline.operators import graph, pairs


def test_pairs_of_split_groups_are_complete_and_single(spark):
    rows = [(g, m, m * 2) for g, n in ((1, 40), (2, 1), (3, 7)) for m in range(n)]
    got = pairs.pairs_within(spark.createDataFrame(rows, "g int, m int, v int"), ["g"], "m", cell=5).collect()
    want = [(g, a, b) for g, n in ((1, 40), (3, 7)) for a, b in itertools.combinations(range(n), 2)]
    assert sorted((r.g, r.a.m, r.b.m) for r in got) == want and all(r.a.v == 2 * r.a.m for r in got)


def test_pairs_are_spread_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(pairs, "PAIRS_PER_TASK", 500)
    rows = spark.createDataFrame([(g, m) for g in range(40) for m in range(30)], "g int, m int")
    per_task = pairs.pairs_within(rows, ["g"], "m").groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in per_task) == 40 * 435 and max(r["count"] for r in per_task) <= 8 * 435


@pytest.mark.parametrize("hub", [3, 12, 1000])
def test_suggestions_equal_brute_force_with_hubs(spark, hub):
    rng = random.Random(5)
    friends = {tuple(sorted(rng.sample(range(60), 2))) for _ in range(110)}
    friends |= {(u, 100) for u in range(0, 60)} | {(u, 101) for u in range(20, 45)} | {(u, 102) for u in range(30, 60)}
    near = {}
    for a, b in friends:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    want = set()
    for u in near:
        common = Counter(w for v in near[u] for w in near[v] if w != u and w not in near[u])
        best = sorted(((-n, w) for w, n in common.items() if n >= 2))[:4]
        want |= {(u, i, w, -n) for i, (n, w) in enumerate(best, 1)}
    edges = spark.createDataFrame(sorted(friends), "user_a long, user_b long")
    assert {tuple(r) for r in graph.suggested_friends(edges, k=4, hub=hub).collect()} == want
