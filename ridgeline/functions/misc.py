"""Small column expressions shared by jobs: id folding, seeded splits, name buckets, report
lines, JSON records, data URIs, interval parsing and vector normalization.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_id(c: Column | str) -> Column:
    """A 64-bit id folded to a signed 32-bit int: the low 32 bits of (x >>> 32) ^ x."""
    x = _col(c).cast("bigint")
    v = F.shiftrightunsigned(x, 32).bitwiseXOR(x)
    return F.shiftright(F.shiftleft(v, 32), 32).cast("int")


def split_random(key: Column | str, weights: tuple[float, ...] = (0.6, 0.4), seed: int = 11) -> Column:
    """Index of the part a key falls in, from a hash of seed and key: stable across partitionings and reruns."""
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string"))), 1, 8), 16, 10).cast("double")
    u = h / float(16**8)
    total = float(sum(weights))
    out = F.lit(len(weights) - 1)
    acc = 0.0
    bounds = []
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    for i in reversed(range(len(bounds))):
        out = F.when(u < bounds[i], F.lit(i)).otherwise(out)
    return out.cast("int")


def initial_bucket(name: Column | str) -> Column:
    """First letter of a name cleaned to a-z, as 1-26; null when no letter is left."""
    cleaned = F.regexp_replace(F.lower(_col(name)), "[^a-z]", "")
    return F.when(F.length(cleaned) > 0, F.ascii(cleaned) - 96)


def report_line(fmt: str, *cols: Column | str) -> Column:
    """A formatted text line such as 'word : count'."""
    return F.format_string(fmt, *[_col(c) for c in cols])


def record_line(sep: str, *cols: Column | str) -> Column:
    """Fields joined by a separator, such as '::' records."""
    return F.concat_ws(sep, *[_col(c).cast("string") for c in cols])


def record_json(*cols: str) -> Column:
    """The named columns of a row as one JSON object."""
    return F.to_json(F.struct(*cols))


def data_uri(mime: str, content: Column | str) -> Column:
    """Binary content as a data URI with base64 text (no line breaks)."""
    b64 = F.regexp_replace(F.base64(_col(content)), "[\\r\\n]", "")
    return F.concat(F.lit(f"data:{mime};base64,"), b64)


def parse_instant(c: Column | str) -> Column:
    """A timestamp from ISO-8601 text or epoch milliseconds given as digits; null otherwise."""
    s = F.trim(_col(c).cast("string"))
    millis = F.when(s.rlike("^-?[0-9]+$"), F.timestamp_millis(s.try_cast("bigint")))
    return F.coalesce(millis, F.try_to_timestamp(s), F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSS]XXX")))


def clean_interval(start: Column | str, end: Column | str, default: str = "INTERVAL 1 DAY") -> tuple[Column, Column]:
    """(start, end) parsed by ``parse_instant``; a missing end becomes start plus ``default``."""
    s = parse_instant(start)
    return s, F.coalesce(parse_instant(end), s + F.expr(default))


def l2_normalize(v: Column | str) -> Column:
    """An array scaled to unit Euclidean length; all-zero arrays stay as they are."""
    arr = _col(v)
    norm = F.sqrt(F.aggregate(arr, F.lit(0.0), lambda a, x: a + x * x))
    return F.when(norm > 0, F.transform(arr, lambda x: x / norm)).otherwise(arr)
