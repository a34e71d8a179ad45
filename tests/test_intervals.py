"""Overlapping intervals against all pairs, with lengths from a microsecond to thousands of years."""

import random
from datetime import datetime, timedelta

from ridgeline.operators.intervals import overlapping_pairs


def test_pairs_of_intervals_of_every_length(spark):
    rng, origin = random.Random(11), datetime(1969, 12, 20)
    rows = []
    for i in range(400):
        start = origin + timedelta(microseconds=rng.randrange(40 * 86_400_000_000))
        rows.append((i % 3, i, start, start + timedelta(microseconds=rng.choice([1, 2**30, 2**30 + 1, rng.randrange(1, 2 ** rng.randint(1, 42))]))))
    day = datetime(1970, 1, 5)
    rows += [(0, 400, day, datetime(9999, 12, 31)), (1, 401, datetime(1, 1, 2), datetime(9999, 12, 31)), (1, 402, day, day + timedelta(hours=1)),
             (1, 403, day + timedelta(hours=1), day + timedelta(hours=2)), (2, 404, day, day), (2, 405, day, day + timedelta(days=400))]
    df = spark.createDataFrame(rows, "room int, id int, start_ts timestamp, end_ts timestamp")
    got = [(r.a_id, r.b_id, r.a_start_ts, r.b_end_ts) for r in overlapping_pairs(df, "room", "id").collect()]
    assert sorted(got) == [(i, j, s, f) for k, i, s, e in rows for m, j, t, f in rows
                           if k == m and i < j and s < e and t < f and s < f and t < e]


def test_an_interval_without_a_foreseeable_end_is_joined(spark):
    rows = [(1, i, datetime(2024, 1, 1, i), datetime(2024, 1, 1, i + 1)) for i in range(20)] + [(1, 20, datetime(2024, 1, 1), datetime(9999, 1, 1))]
    pairs = overlapping_pairs(spark.createDataFrame(rows, "room int, id int, start_ts timestamp, end_ts timestamp"), "room", "id")
    assert {(r.a_id, r.b_id) for r in pairs.collect()} == {(i, 20) for i in range(20)}
