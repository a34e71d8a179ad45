"""Secrets in documents, including credentials whose parts stand apart.

Strong patterns are reported wherever they match. A login name, a bare key or an endpoint
alone proves nothing; such weak parts are reported only where a complementary part lies
within the same scope, found by joining the intervals of both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.spans import listed, matches, number_of
from ridgeline.llm.tables import documents, saved

_ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Patterns by kind; the first three are strong.
PATTERNS = {
    "assign": _ASSIGN,
    "access": r"AKIA[A-Z0-9]{16,}+",
    "hex": r"[0-9a-f]{24,}+",
    "key": r"(?<![A-Za-z0-9/+=])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])",
    "login": r"""(?i:\b(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[a-z0-9_.@-]{3,64}+)""",
    "endpoint": r"""(?i:\b(?:https?|jdbc:[a-z]+|postgres|mysql|redis|mongodb|amqp)://[a-z0-9.:@_-]{4,200}+)""",
}
_STRONG = ("assign", "access", "hex")
#: The part of a credential that each kind is.
_ROLES = {"assign": "secret", "access": "name", "hex": "secret", "key": "secret", "login": "name", "endpoint": "place"}


def find_secrets(docs: DataFrame, scope: int = 200) -> DataFrame:
    """Spans of secrets in ``docs`` (doc_id, text): row, doc_id, kind, order, start, end, value, strong.

    A name or an endpoint needs a secret within ``scope`` characters, and a bare key a name. A text without secrets, or a null one, keeps one row with a null kind.
    """
    roles = F.create_map(*[F.lit(x) for pair in _ROLES.items() for x in pair])
    found = matches(docs, PATTERNS).drop("before")
    fails = (F.col("kind") == "assign") & (F.length(F.regexp_extract("value", _ASSIGN, 2)) < 6)
    found = found.withColumns({"strong": F.col("kind").isin(*_STRONG), "kind": F.when(fails, None).otherwise(F.col("kind"))})
    found = saved(found.withColumns({"role": roles[F.col("kind")], "cell": F.floor(F.col("start") / scope)}), "secret-parts")
    # a weak part may cross into other cells, and each of them can hold its complement's reach
    weak = found.where("kind is not null and not strong").withColumn(
        "cell", F.explode(F.sequence(F.col("cell"), F.floor(F.col("end") / scope))))
    # a role's outermost parts in a cell decide for all of them
    cells = found.where("kind is not null").groupBy("row", "cell", "role").agg(
        F.min("start").alias("first"), F.max("end").alias("last"))
    near = cells.select("row", F.col("role").alias("other"), "first", "last",
                        F.explode(F.sequence(F.col("cell") - 1, F.floor(F.col("last") / scope) + 1)).alias("cell"))
    linked = weak.join(near, ["row", "cell"]).where(
        (F.col("other") == F.when(F.col("role") == "secret", "name").otherwise("secret")) & (F.col("first") - F.col("end") <= scope) & (F.col("start") - F.col("last") <= scope))
    linked = linked.select(weak.columns).drop("cell").distinct()
    nothing = found.select("row", "doc_id").distinct()
    spans = found.where("strong and kind is not null").drop("cell").unionByName(linked).drop("role", "doc_id")
    return nothing.join(spans, "row", "left")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts and checksum of the strong spans, and all spans."""
    span = F.struct("start", "order", "kind", "end", "strong")
    rows = find_secrets(documents(spark, base_dir)).groupBy("row", "doc_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("kind").isNotNull(), span))).alias("spans"))
    strong = F.filter("spans", lambda s: s["strong"])
    return rows.select("doc_id", *map(number_of, _STRONG), F.sha2(listed(strong), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
