"""Personal data in documents: labelling rules vote, and a classifier learns from their votes.

Exact patterns are reported wherever they match. Looser candidates get votes from format,
gazetteer and context rules. Expectation-maximisation estimates how reliable each rule is
from the counts of vote patterns, and a logistic regression fitted on the resulting
probabilities decides about the candidates.
"""

from __future__ import annotations

from math import prod

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.spans import listed, matches, number_of
from ridgeline.llm.tables import documents, saved

#: Patterns by kind; the first four are exact.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "national_phone": r"(?<![0-9+().-])(?<!\+[0-9]{1,3}\x20)\(?[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}(?![0-9-])",
    "identity_number": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "person": r"\b(?:Mr|Mrs|Ms|Dr|Prof)\.?\x20\p{Lu}\p{Ll}{1,30}+(?:\x20\p{Lu}\p{Ll}{1,30}+)?",
}
_EXACT = ("email", "ip", "card", "phone")
_CUES = r"(?i)\b(?:tel|phone|call|fax|mobile|e-?mail|mail|contact|card|visa|ssn|social security|passport|address|name|ip|host)\b"
_COUNTER_CUES = r"(?i)\b(?:version|release|isbn|order|invoice|serial|part|model|page|section|figure|table)\b"
#: Given names that mark the words after a title as a person.
_GIVEN_NAMES = "james mary robert patricia john jennifer michael linda david elizabeth anna maria jean pierre hans carlos".split()


def _passes_luhn(digits: Column) -> Column:
    at = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int") * (2 - i % 2)
        return total + F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(at, F.lit(0), add) % 10 == 0


def _valid() -> Column:
    """Whether a match of an exact pattern also has the right digits."""
    value, kind = F.col("value"), F.col("kind")
    digits = F.regexp_replace(value, "[^0-9]", "")
    parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", ""))
    small = F.forall(parts, lambda p: F.when(F.length(p) <= 3, p.cast("int") <= 255).otherwise(False))
    return (F.when(kind == "ip", small)
            .when(kind == "card", F.when(F.length(digits).between(13, 19), _passes_luhn(digits)).otherwise(False))
            .when(kind == "phone", F.length(digits).between(9, 15)).otherwise(True))


def _votes() -> dict[str, Column]:
    """Each rule's vote on a candidate: 1 personal, -1 not, 0 no opinion."""
    value, before, kind = F.col("value"), F.col("before"), F.col("kind")
    digits = F.regexp_replace(value, "[^0-9]", "")
    exact = kind.isin(*_EXACT)
    first = F.lower(F.regexp_extract(value, r"\x20(\p{L}+)", 1))
    return {
        "cue": F.when(before.rlike(_CUES), 1).when(before.rlike(_COUNTER_CUES), -1).otherwise(0),
        "format": F.when(exact & F.col("valid"), 1).when(exact, -1).otherwise(0),
        "gazetteer": F.when(first.isin(*_GIVEN_NAMES) | value.rlike(r"(?i)\.(?:com|org|net|edu|gov|de|fr|es|uk)$"), 1).otherwise(0),
        "digits": F.when(digits.rlike(r"^(?:000|666|9[0-9]{2})|^(.)\1+$") | value.rlike(r"^[01]\.[0-9]\."), -1)
        .when(F.length(digits).between(9, 16), 1).otherwise(0),
        "inside_number": F.when(before.rlike(r"[0-9#$%=/]\x20?$"), -1).otherwise(0),
    }


def estimate_reliability(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that a vote pattern marks personal data, by expectation-maximisation.

    ``patterns`` counts candidates by their votes. Rules count as independent given the truth;
    the first guess is the majority. Patterns are few whatever the number of documents.
    """
    belief = {v: min(0.9, max(0.1, 0.5 + 0.2 * sum(v))) for v in patterns}
    for _ in range(rounds):
        share, rates = {}, {}
        for truth in (0, 1):
            weight = {v: n * (belief[v] if truth else 1 - belief[v]) for v, n in patterns.items()}
            total = sum(weight.values())
            share[truth] = total + 1.0
            rates[truth] = [{x: (sum(w for v, w in weight.items() if v[i] == x) + 1.0) / (total + 3.0) for x in (-1, 0, 1)}
                            for i in range(len(next(iter(patterns), ())))]
        for v in patterns:
            odds = [share[t] * prod(r[x] for r, x in zip(rates[t], v)) for t in (0, 1)]
            belief[v] = odds[1] / sum(odds)
    return belief


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Spans of personal data in ``docs`` (doc_id, text): row, doc_id, kind, order, start, end, value, exact.

    A text without any, or a null one, keeps one row with a null kind.
    """
    found = matches(docs, PATTERNS).withColumn("valid", _valid())
    votes = _votes()
    found = saved(found.withColumns(votes | {"exact": F.col("kind").isin(*_EXACT) & F.col("valid")}), "personal-data")
    counts = {tuple(r[n] for n in votes): r["count"] for r in found.where("kind is not null").groupBy(*votes).count().collect()}
    spark, score = docs.sparkSession, F.lit(0.0)
    if counts:
        belief = estimate_reliability(counts)
        soft = [([float(x) for x in v], y, n * p) for v, n in counts.items() for y, p in ((1.0, belief[v]), (0.0, 1 - belief[v]))]
        train = spark.createDataFrame(soft, "x array<double>, label double, weight double").withColumn("features", array_to_vector("x"))
        model = LogisticRegression(weightCol="weight", regParam=0.01).fit(train)
        z = sum((F.col(n) * float(w) for n, w in zip(votes, model.coefficients)), F.lit(float(model.intercept)))
        score = 1 / (1 + F.exp(-z))
    kept = F.col("exact") | (~F.col("kind").isin(*_EXACT) & (score >= threshold))
    spans = found.where(kept).select("row", "kind", "order", "start", "end", "value", "exact")
    return found.select("row", "doc_id").distinct().join(spans, "row", "left")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of every document: counts and checksum of the exact spans, and all spans."""
    span = F.struct("order", "start", "kind", "end", "exact")
    rows = find_personal_data(documents(spark, base_dir)).groupBy("row", "doc_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("kind").isNotNull(), span))).alias("spans"))
    exact = F.filter("spans", lambda s: s["exact"])
    return rows.select("doc_id", *map(number_of, _EXACT), F.sha2(listed(exact), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in angle brackets.

    Of spans that overlap the first names them all. Other columns stay as they are, n_chars
    included. Rows of one doc_id are told apart by their texts.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text")).alias("doc_id")
    spans = find_personal_data(docs.select(key, "text")).where("kind is not null").groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("start", "end", "kind"))).alias("spans"))
    spans = spans.select(F.col("doc_id.doc_id").alias("doc"), F.col("doc_id.text").alias("key"), "spans")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("d"))
    text = F.col("d.text")

    def ahead(at: Column, to: Column) -> Column:
        return F.substring(text, (at + 1).cast("int"), (to - at).cast("int"))

    def cover(done: Column, s: Column) -> Column:
        more = F.concat(done["out"], ahead(done["at"], s["start"]), F.lit("<"), s["kind"], F.lit(">"))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= done["at"], more).otherwise(done["out"]).alias("out"))

    masked = F.aggregate("spans", F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out")), cover,
                         lambda x: F.concat(x["out"], ahead(x["at"], F.length(text))))
    same = F.col("d.doc_id").eqNullSafe(F.col("doc")) & (F.xxhash64(text) == F.col("key"))
    joined = rows.join(spans, same, "left").withColumn("masked", F.coalesce(masked, text))
    return joined.select(*[(F.col("masked") if c == "text" else F.col(f"d.`{c}`")).alias(c) for c in docs.columns])
