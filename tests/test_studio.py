import pytest
from support import assert_matches_sql

from ridgeline.plans import studio as S

CASES = [
    ("member_roster", S.MEMBER_ROSTER_SQL),
    ("member_lookup", S.MEMBER_LOOKUP_SQL),
    ("pending_bookings", S.PENDING_BOOKINGS_SQL),
    ("apply_booking_decisions", S.APPLY_BOOKING_DECISIONS_SQL),
    ("booking_constraint_violations", S.BOOKING_CONSTRAINT_VIOLATIONS_SQL),
    ("clean_booking_intervals", S.CLEAN_BOOKING_INTERVALS_SQL),
    ("booking_conflicts", S.BOOKING_CONFLICTS_SQL),
    ("slot_occupancy", S.SLOT_OCCUPANCY_SQL),
    ("overlap_groups", S.OVERLAP_GROUPS_SQL),
    ("peak_concurrency", S.PEAK_CONCURRENCY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_studio_job_matches_sql(spark, medium, name, sql):
    assert_matches_sql(getattr(S, name)(spark, medium), medium, sql)


def test_runs_and_peaks_on_worked_example(spark):
    from datetime import datetime, timedelta

    from ridgeline.operators import intervals as iv
    t0 = datetime(2026, 3, 2, 8, 0)
    rows = [(1, i, t0 + timedelta(minutes=a), t0 + timedelta(minutes=b)) for i, (a, b) in
            enumerate([(0, 10), (5, 15), (10, 12), (15, 20)], start=1)]
    df = spark.createDataFrame(rows, "studio_id int, booking_id long, start_ts timestamp, end_ts timestamp")
    got = {r.booking_id: (r.run, r.depth) for r in iv.runs_and_depth(df, "studio_id", "booking_id").collect()}
    assert [got[i][0] for i in (1, 2, 3, 4)] == [1, 1, 1, 2]
    assert max(got[i][1] for i in (1, 2, 3)) == 2 and got[4][1] == 1
