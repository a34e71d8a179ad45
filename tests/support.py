"""Helpers shared by the tests: test-data folders and DuckDB comparisons over the test tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "posts friend_lists catalog_items ratings readings media descriptors clips samples members bookings "
    "decisions cars rentals car_requests weather_log documents pages embeddings events part orders lineitem customer labels"
).split()


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=repr)


def sql_rows(base_dir, sql, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in duck(base_dir).execute(sql).fetchall()), key=repr)


def assert_matches_sql(df, base_dir, sql, digits=6):
    got = rows_of(df, digits)
    want = sql_rows(base_dir, sql, digits)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
