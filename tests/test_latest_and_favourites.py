"""What was last known at each reading, and what friends like."""

import os
import random
from collections import Counter

import pytest
from support import assert_matches_sql, data_dir

from ridgeline.operators.intervals import latest_known
from ridgeline.plans import graph as G
from ridgeline.plans import sensors as S

JOBS = [(S.heart_rate_context, S.HEART_RATE_CONTEXT_SQL), (G.friends_favourites, G.FRIENDS_FAVOURITES_SQL)]


@pytest.mark.parametrize("job,sql", JOBS)
def test_tables_match_sql(spark, medium, job, sql):
    assert job(spark, medium).count() > 0
    assert_matches_sql(job(spark, medium), medium, sql)


@pytest.mark.skipif(not os.path.isdir(data_dir("odd")), reason="no tables with odd rows")
@pytest.mark.parametrize("job,sql", JOBS)
def test_tables_with_odd_rows_match_sql(spark, job, sql):
    assert_matches_sql(job(spark, data_dir("odd")), data_dir("odd"), sql)


def test_values_are_known_across_empty_chunks(spark):
    rows = [(1, 0, 1, 5, None), (1, 0, 2, None, 7), (1, 3, 9, None, None), (1, 4, 10, 6, None), (1, 4, 11, None, None), (2, 0, 1, None, None)]
    df = spark.createDataFrame(rows, "k int, chunk int, at int, a int, b int")
    got = {(r.k, r["at"]): (r.a, r.b) for r in latest_known(df, "k", "chunk", ["at"], ["a", "b"]).collect()}
    assert got == {(1, 1): (5, None), (1, 2): (5, 7), (1, 9): (5, 7), (1, 10): (6, 7), (1, 11): (6, 7), (2, 1): (None, None)}
