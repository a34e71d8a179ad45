"""Column expressions for tokens, sentences and lexicon scores.

All of them are native Spark expressions (regular expressions and higher-order
functions), so they run inside the JVM next to the scan, with no Python per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Positive and negative word lists of the sentiment lexicon.
POSITIVE_WORDS = (
    "good great love happy best nice awesome amazing excellent fun beautiful perfect enjoy wonderful glad cool"
).split()
NEGATIVE_WORDS = (
    "bad hate sad worst awful terrible boring angry poor ugly horrible annoying disappointing broken tired gross"
).split()

# Stop words dropped from normalized terms.
STOP_WORDS = (
    "the and for with this that was are not all new out day today now time what when how more very really one two "
    "got see here there about after back again still going get make like can will our you"
).split()

# Names of sentiment classes 0 to 4.
SENTIMENT_NAMES = ("very negative", "negative", "neutral", "positive", "very positive")

# Unicode white space, as Java's \s under UNICODE_CHARACTER_CLASS.
_WS = "(?U)\\s"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_tokens(text: Column | str) -> Column:
    """Tokens between U+0020 characters, empty ones dropped; everything else is kept."""
    return F.filter(F.split(_col(text), " ", -1), lambda t: t != "")


def letter_tokens(text: Column | str) -> Column:
    """Maximal runs of Unicode letters, each lower-cased (full Unicode mapping)."""
    return F.transform(F.regexp_extract_all(_col(text), F.lit("\\p{L}+"), 0), lambda t: F.lower(t))


def normalized_terms(text: Column | str) -> Column:
    """The text's letter tokens longer than two characters that are no stop words, in order."""
    return F.filter(letter_tokens(text), lambda t: (F.length(t) > 2) & ~t.isin(STOP_WORDS))


def counted(items: Column) -> Column:
    """Structs (item, n) of the different items of an array and how often each occurs, in ascending order.

    Items are counted within their row: no shuffle, and memory for one row at a time.
    """
    def runs(s: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.size(s)), lambda i: (i == 1) | (F.get(s, i - 1) != F.get(s, i - 2)))
        return _with(starts, lambda b: F.transform(b, lambda i, k: F.struct(
            F.get(s, i - 1).alias("item"), (F.coalesce(F.get(b, k + 1), F.size(s) + 1) - i).cast("bigint").alias("n"))))

    return _with(F.sort_array(items), lambda s: F.when(F.size(s) > 0, runs(s)))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is named there."""
    return F.transform(F.array(value), use)[0]


def is_blank(text: Column | str) -> Column:
    """True when the text is null or holds only white space."""
    c = _col(text)
    return c.isNull() | ~c.rlike("(?U)\\S")


def strip_ws(text: Column | str) -> Column:
    """Trim Unicode white space at both ends."""
    return F.regexp_replace(_col(text), f"^{_WS}+|{_WS}+$", "")


def sentences(text: Column | str, separators: str = ".!?\n") -> Column:
    """Non-empty trimmed pieces of the text between separator characters."""
    pattern = "[" + "".join("\\n" if ch == "\n" else "\\" + ch for ch in separators) + "]"
    return F.filter(F.transform(F.split(_col(text), pattern, -1), strip_ws), lambda s: s != "")


def longest_piece(pieces: Column) -> Column:
    """Struct (sentence, position, length) of the longest piece; the earliest wins a tie.

    Null when there are no pieces. Lengths are code points.
    """
    indexed = F.transform(
        pieces, lambda s, i: F.struct(F.length(s).alias("length"), (-i).alias("neg_pos"), s.alias("sentence"))
    )
    best = F.array_max(indexed)
    return F.when(
        F.size(pieces) > 0,
        F.struct(
            best["sentence"].alias("sentence"),
            (-best["neg_pos"]).cast("int").alias("position"),
            best["length"].cast("int").alias("length"),
        ),
    )


def lexicon_score(tokens: Column) -> Column:
    """Positive minus negative lexicon words among the tokens, repeats counted."""
    pos = F.lit(POSITIVE_WORDS)
    neg = F.lit(NEGATIVE_WORDS)
    return (
        F.size(F.filter(tokens, lambda t: F.array_contains(pos, t)))
        - F.size(F.filter(tokens, lambda t: F.array_contains(neg, t)))
    ).cast("int")


def sentiment_class(score: Column) -> Column:
    """2 plus the score clamped to [-2, 2]: classes 0 (very negative) to 4 (very positive)."""
    return (F.lit(2) + F.greatest(F.lit(-2), F.least(F.lit(2), score))).cast("int")


def text_sentiment(text: Column | str) -> Column:
    """Sentiment class of the text's longest sentence; null where there is none."""
    return _with(longest_piece(sentences(text))["sentence"], lambda s: F.when(s.isNotNull(), sentiment_class(lexicon_score(letter_tokens(s)))))


def sentiment_name(cls: Column) -> Column:
    """Name of a class 0-4; other values give ''."""
    out = F.lit("")
    for i in reversed(range(len(SENTIMENT_NAMES))):
        out = F.when(cls == i, F.lit(SENTIMENT_NAMES[i])).otherwise(out)
    return out


def letters_only(text: Column | str, fill: str = " ") -> Column:
    """Every character outside a-z and A-Z becomes ``fill``, then the text is lower-cased."""
    return F.lower(F.regexp_replace(_col(text), "[^a-zA-Z]", fill))
