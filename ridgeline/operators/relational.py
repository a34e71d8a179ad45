"""Registrations, lookups, key checks and decision merges as batch table changes.

Each change returns a new snapshot (and a report of rejected rows) instead of
updating rows in place, so a rerun from the same inputs gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def insert_first(rows: DataFrame, key: str, order: list[Column], defaults: dict[str, object]) -> tuple[DataFrame, DataFrame]:
    """Insert the first row of each key in ``order``; later rows are rejected.

    Returns (table, rejected); ``defaults`` fill nulls of the inserted rows, and
    rejected rows carry reason 'existing login'.
    """
    ranked = rows.withColumn("_n", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    table = ranked.where("_n = 1").drop("_n")
    for c, v in defaults.items():
        table = table.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    rejected = ranked.where("_n > 1").drop("_n").withColumn("reason", F.lit("existing login"))
    return table.select(*rows.columns), rejected


def unique_matches(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``table`` for the given keys, only where exactly one row holds the key."""
    once = (
        table.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"), F.first(F.struct(*table.columns)).alias("_r"))
        .where("_n = 1")
        .select("_r.*")
    )
    return once.join(keys.select(key).distinct(), key, "left_semi")


def latest_decision(decisions: DataFrame, key: str, at: str, decision: str, winner_on_tie: str) -> DataFrame:
    """Per key, the decision with the latest ``at``; on equal times ``winner_on_tie`` wins."""
    rank = F.struct(F.col(at), (F.col(decision) == winner_on_tie).alias("_w"))
    return decisions.groupBy(key).agg(F.max_by(decision, rank).alias(decision))


def key_violations(table: DataFrame, key: str, not_null: dict[str, str], parent: DataFrame | None = None,
                   fk: str | None = None, fk_rule: str = "unknown_user") -> DataFrame:
    """Rows (key, rule) for duplicate keys, nulls in required columns and missing parents."""
    dup = table.groupBy(key).count().where("count > 1").select(key, F.lit("duplicate_key").alias("rule"))
    parts = [dup]
    for col, rule in not_null.items():
        parts.append(table.where(F.col(col).isNull()).select(key, F.lit(rule).alias("rule")))
    if parent is not None and fk:
        orphans = table.where(F.col(fk).isNotNull()).join(parent.select(fk).distinct(), fk, "left_anti")
        parts.append(orphans.select(key, F.lit(fk_rule).alias("rule")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()
