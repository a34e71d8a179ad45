from support import assert_matches_sql

from ridgeline.operators import graph as g
from ridgeline.operators import matrix as m
from ridgeline.plans import graph as G


def test_friend_edges_match_sql(spark, medium):
    assert_matches_sql(G.friend_edges(spark, medium), medium, G.FRIEND_EDGES_SQL)


def test_mutual_friends_match_sql(spark, medium):
    assert_matches_sql(G.mutual_friends(spark, medium), medium, G.MUTUAL_FRIENDS_SQL)


def test_mutual_friends_brute_force_on_odd_lines(spark):
    lines = [(1, [2, 3, 3, 1]), (2, [3]), (3, []), (4, [1, 2, 3]), (1, [5]), (5, [4])]
    df = spark.createDataFrame(lines, "user_id long, friends array<long>")
    got = {(r.user_a, r.user_b): list(r.common) for r in g.common_friends(g.undirected_edges(g.directed_pairs(df))).collect()}
    adj = {}
    for u, fs in lines:
        for f in fs:
            if f != u:
                adj.setdefault(u, set()).add(f)
                adj.setdefault(f, set()).add(u)
    want = {(a, b): sorted(adj[a] & adj[b]) for a in adj for b in adj[a] if a < b}
    assert got == want


def test_matrix_add_inner_and_full(spark):
    a = spark.createDataFrame([(0, 0, 1.0), (0, 1, 2.0), (1, 1, 3.0)], "i long, j long, value double")
    b = spark.createDataFrame([(0, 0, 10.0), (2, 2, 5.0)], "i long, j long, value double")
    assert sorted(tuple(r) for r in m.matrix_add(a, b).collect()) == [(0, 0, 11.0)]
    assert sorted(tuple(r) for r in m.matrix_add(a, b, "full").collect()) == [
        (0, 0, 11.0), (0, 1, 2.0), (1, 1, 3.0), (2, 2, 5.0)]
    assert sorted(tuple(r) for r in m.matrix_add(b, a).collect()) == [(0, 0, 11.0)]
