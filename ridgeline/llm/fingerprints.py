"""Document fingerprints that tell which paragraphs two versions of a text differ in.

A fingerprint is an invertible Bloom lookup sketch of a text's paragraphs: each paragraph's
digest is added to one cell in each of three tables. Subtracting two fingerprints cancels the
paragraphs they share, and peeling cells that hold a single digest recovers the others. The
cells come in levels, each for half as many paragraphs as the one before it, so that a
fingerprint's size is bounded whatever the length of the text: where much differs, the levels
that still peel tell about how much. With the paragraphs at hand, larger tables then find the
exact difference. DataFrame functions do all of it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.tables import discard, saved

_TABLES = 3
#: Cells in each table of a stored fingerprint's levels, and the number of levels.
_SIZE, _LEVELS = 4, 16
#: A paragraph is a line; a long line is cut at ends of sentences.
_PARAGRAPH = r"[^\n]{1,100}[^\n.!?]{0,100}[.!?]*\n*|\n+"


def paragraphs(text: Column) -> Column:
    """Distinct digests of a text's paragraphs."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(_PARAGRAPH), F.lit(0)), lambda p: F.xxhash64(p)))


def _check(digest: Column) -> Column:
    return F.hash(digest, F.lit("check")).cast("long")


def _level(digest: Column, levels: int) -> Column:
    """Half of all digests are in level 0, a quarter in level 1, and so on; the last level takes the rest."""
    bits = F.xxhash64(digest, F.lit("level")).bitwiseOR(F.lit(1 << (levels - 1)).cast("long"))
    return F.bit_count(F.bitwise_not(bits).bitwiseAND(bits - 1))


def _cell(digest: Column, table: int, size: int, levels: int) -> Column:
    place = F.pmod(F.xxhash64(digest, F.lit(table), F.lit(size)), F.lit(size)) + table * size
    return place if levels == 1 else place + _level(digest, levels) * (_TABLES * size)


def _cells(digest: Column, size: int, levels: int) -> Column:
    return F.array(*[_cell(digest, t, size, levels).cast("long") for t in range(_TABLES)])


def _summed(cells: DataFrame, *keys: str) -> DataFrame:
    """One row per cell; those that cancelled out are gone."""
    return cells.groupBy(*keys, "cell").agg(
        F.sum("n").alias("n"), F.bit_xor("digest").alias("digest"), F.bit_xor("check").alias("check")).where(
        "cell is null or n <> 0 or digest <> 0")


def fingerprints(sets: DataFrame, columns: list[str]) -> DataFrame:
    """The fingerprints of the sets of digests in ``columns`` of ``sets``, whose ``row`` tells its rows apart.

    Returns row and the columns, now as text: the number of paragraphs, then each used cell as
    cell.count.digest.check. Equal sets have equal fingerprints; that of an empty or null set is '0'.
    """
    named = F.array(*[F.struct(F.lit(i).alias("column"), F.col(c).alias("digests")) for i, c in enumerate(columns)])
    rows = sets.repartition("row").select("row", F.explode(named).alias("x")).select("row", "x.column", F.explode_outer("x.digests").alias("digest"))
    rows = rows.select("row", "column", "digest", F.lit(1).cast("long").alias("n"), _check(F.col("digest")).alias("check"),
                       F.explode_outer(F.when(F.col("digest").isNotNull(), _cells(F.col("digest"), _SIZE, _LEVELS))).alias("cell"))
    cell = F.concat_ws(".", "cell", "n", F.hex("digest"), F.hex("check"))
    stored = _summed(rows, "row", "column").groupBy("row", "column").agg(
        (F.coalesce(F.sum(F.when(F.col("cell").isNotNull(), F.col("n"))), F.lit(0)) / _TABLES).cast("long").cast("string").alias("count"),
        F.sort_array(F.collect_list(F.when(F.col("cell").isNotNull(), cell))).alias("cells"))
    text = F.concat_ws(" ", "count", "cells")
    return stored.groupBy("row").agg(*[F.max(F.when(F.col("column") == i, text)).alias(c) for i, c in enumerate(columns)])


def _peeled(cells: DataFrame, size: int, levels: int, rounds: int = 9) -> DataFrame:
    """(pair, n_differing, exact, differing) from the subtracted ``cells`` (pair, cell, n, digest, check).

    Each round peels one table: a digest alone in its cell there is noted under a negative cell
    number and taken out of its cells in the others. A pair's cells stay in one partition, so
    rounds shuffle nothing. Every pair needs a row whose cell is null.
    """
    def entry(cell: Column, n: Column) -> Column:
        return F.struct(cell.cast("long").alias("cell"), n.alias("n"), F.col("digest"), F.col("check"))

    cell, n, digest = F.col("cell"), F.col("n"), F.col("digest")
    for turn in range(rounds):
        table = turn % _TABLES
        here = (cell >= 0) & (F.floor(cell / size) % _TABLES == table)
        alone = here & (F.abs(n) == 1) & (_check(digest) == F.col("check")) & (_cell(digest, table, size, levels) == cell)
        found = F.array(entry(digest.bitwiseOR(F.bitwise_not(F.lit((1 << 63) - 1))), n),
                        *[entry(_cell(digest, t, size, levels), -n) for t in range(_TABLES) if t != table])
        cells = _summed(cells.select("pair", F.explode(F.when(alone, found).otherwise(F.array(entry(cell, n)))).alias("x")).select("pair", "x.*"), "pair")
    one = F.struct("digest", n.cast("int").alias("side"), _level(digest, levels).alias("level"))
    ends = cells.groupBy("pair").agg(F.max(F.when(cell >= 0, F.floor(cell / (_TABLES * size)))).alias("stuck"),
                                     F.collect_list(F.when(cell < 0, one)).alias("found"))
    above = F.greatest(F.size(F.filter("found", lambda x: x["level"] > F.col("stuck"))), F.lit(1))
    return ends.select("pair", F.when(F.col("stuck").isNull(), F.size("found")).otherwise(above * F.pow(F.lit(2), F.col("stuck") + 1)).cast("long").alias("n_differing"),
                       F.col("stuck").isNull().alias("exact"),
                       F.transform("found", lambda x: F.struct(x["digest"].alias("digest"), x["side"].alias("side"))).alias("differing"))


def paragraph_count(fingerprint: Column) -> Column:
    return F.substring_index(fingerprint, " ", 1).cast("long")


def subtract(pairs: DataFrame) -> DataFrame:
    """What the texts of two stored fingerprints differ in, for ``pairs`` (pair, a, b); texts aren't needed.

    Returns pair, n_differing (paragraphs in one text only), exact, and differing: the recovered
    digests, with side 1 for those of a and -1 for those of b. Where the fingerprints are too
    small for the difference, exact is false, n_differing an estimate and differing incomplete.
    """
    sides = F.array(*[F.struct(F.lit(s).alias("side"), F.split(c, " ").alias("cells")) for s, c in ((1, "a"), (-1, "b"))])
    part = F.split("text", r"\.")
    number = lambda i: F.conv(part[i], 16, -10).cast("long")
    # the leading count becomes the row without a cell
    is_cell = F.size(part) == 4
    cells = pairs.repartition("pair").select("pair", F.explode(sides).alias("x")).select("pair", "x.side", F.explode("x.cells").alias("text")).select(
        "pair", F.when(is_cell, part[0].cast("long")).alias("cell"), F.when(is_cell, part[1].cast("long") * F.col("side")).alias("n"),
        F.when(is_cell, number(2)).alias("digest"), F.when(is_cell, number(3)).alias("check"))
    return _peeled(_summed(cells, "pair"), _SIZE, _LEVELS)


def differing(pairs: DataFrame, first_size: int = 64) -> DataFrame:
    """The exact difference of the sets of digests a and b, for ``pairs`` (pair, a, b); columns as ``subtract``.

    Tables grow eightfold for the pairs that do not peel.
    """
    def entry(digest: Column, n: int) -> Column:
        return F.struct(digest.cast("long").alias("digest"), F.lit(n).cast("long").alias("n"))

    done, size, todo, used = [], first_size, pairs, []
    while True:
        # the entry without a digest keeps a row of every pair
        signed = F.concat(F.array(entry(F.lit(None), 0)), F.transform("a", lambda d: entry(d, 1)), F.transform("b", lambda d: entry(d, -1)))
        rows = todo.repartition("pair").select("pair", F.explode(signed).alias("x")).select("pair", "x.*")
        cells = rows.select("pair", "n", "digest", _check(F.col("digest")).alias("check"), F.explode_outer(
            F.when(F.col("digest").isNotNull(), _cells(F.col("digest"), size, 1))).alias("cell"))
        found = saved(_peeled(_summed(cells, "pair"), size, 1), "differing")
        done.append(found.where("exact"))
        stuck = found.where("not exact").select("pair")
        if stuck.isEmpty():
            discard(*used)
            return reduce(DataFrame.union, done)
        todo, size = saved(todo.join(stuck, "pair", "left_semi"), "larger-fingerprints"), size * 8
        used.append(todo)


def likeness(n_a: Column, n_b: Column, n_differing: Column) -> Column:
    """Share of common paragraphs in all paragraphs of two texts, from 0 to 1; 1 where both have none."""
    total = n_a + n_b
    return F.when(total == 0, 1.0).otherwise((total - F.least(n_differing, total)) / (total + n_differing))


def compare_versions(texts: DataFrame, first: str, others: list[str]) -> DataFrame:
    """How alike the text in column ``first`` is to those in the columns ``others``, row by row.

    Stored fingerprints are subtracted; where they do not peel, larger ones are made of both texts.
    Returns the other columns of ``texts``, <column>_fingerprint for each text and near_<column>
    for each of ``others``. Null texts count as empty. Repeated rows stay. An empty table gives none.
    """
    columns = [first, *others]
    rest = F.struct(*[F.col(f"`{c}`") for c in texts.columns if c not in columns]).alias("rest")
    sets = saved(texts.select(rest, F.monotonically_increasing_id().alias("row"),
                              *[paragraphs(F.coalesce(c, F.lit(""))).alias(f"s{i}") for i, c in enumerate(columns)]), "paragraphs")
    names, n = [f"s{i}" for i in range(len(columns))], len(others)
    stored = saved(fingerprints(sets, names), "fingerprints")

    def pairs(rows: DataFrame) -> DataFrame:
        each = F.array(*[F.struct((F.col("row") * n + i).alias("pair"), F.col(c).alias("b")) for i, c in enumerate(names[1:])])
        return rows.select(F.col("s0").alias("a"), F.explode(each).alias("p")).select("p.pair", "a", "p.b")

    found = saved(subtract(pairs(stored)).select("pair", "n_differing", "exact"), "subtracted")
    larger = differing(pairs(sets).join(found.where("not exact").select("pair"), "pair", "left_semi")).select("pair", "n_differing")
    counts = found.where("exact").select("pair", "n_differing").union(larger).groupBy(F.floor(F.col("pair") / n).alias("row")).agg(
        *[F.max(F.when(F.col("pair") % n == i, F.col("n_differing"))).alias(f"d{i}") for i in range(n)])
    near = [likeness(F.size("sets.s0"), F.size(f"sets.s{i + 1}"), F.col(f"d{i}")).alias(f"near_{c}") for i, c in enumerate(others)]
    return sets.alias("sets").join(stored.alias("stored"), "row").join(counts, "row").select(
        "rest.*", *[F.col(f"stored.s{i}").alias(f"{c}_fingerprint") for i, c in enumerate(columns)], *near)
