"""Keys and dependencies of a table: which columns identify a row, and which columns determine others.

There are too many column sets to count each. Two rows that agree in some columns rule out every set of these
columns as a key, so the search goes from one border to the other: the smallest sets that no such pair rules out
are tested together in one aggregation, each that fails brings pairs that rule out more, and what passes is a
smallest key. The same pairs rule out dependencies.

In a large table most pairs are found among few rows that share a value. They only save tests: whatever they leave
is tested on all rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.config import save_table

#: Rows among which a larger table is first searched for pairs.
CLOSE_ROWS = 200_000


def _smallest(sets: set[frozenset[int]]) -> set[frozenset[int]]:
    return {s for s in sets if not any(other < s for other in sets)}


def _narrowed(candidates: set[frozenset[int]], agreeing: frozenset[int], n: int) -> set[frozenset[int]]:
    """The smallest sets that contain one of ``candidates`` and a column outside ``agreeing``."""
    outside = set(range(n)) - agreeing
    return _smallest({c for c in candidates if c & outside} | {c | {k} for c in candidates if not c & outside for k in outside})


def _tests(columns: list[str], sets: list[frozenset[int]]) -> Column:
    """``(i, mark_a, mark_b)`` of each set: its number and a 128-bit checksum of its values, with NULL equal to NULL."""

    def test(i: int, of: frozenset[int]) -> Column:
        parts = [p for k in sorted(of) for p in (F.col(columns[k]).isNull(), F.col(columns[k]))]
        return F.struct(F.lit(i).alias("i"), F.xxhash64(F.lit(0), *parts).alias("mark_a"), F.xxhash64(F.lit(1), *parts).alias("mark_b"))

    return F.inline(F.array(*[test(i, s) for i, s in enumerate(sets)]))


def _repeated(rows: DataFrame, sets: list[frozenset[int]]) -> list[frozenset[int]]:
    """The sets that are no keys."""
    found = rows.select(_tests(rows.columns, sets)).groupBy("i", "mark_a", "mark_b").count().where("count > 1").select("i").distinct().collect()
    return [sets[r["i"]] for r in found]


def _pairs(rows: DataFrame, sets: list[frozenset[int]]) -> set[tuple[frozenset[int], frozenset[int], frozenset[int]]]:
    """How two rows compare that agree in one of ``sets``; there are few different ways.

    Each has the columns in which they agree, those of them that aren't NULL, and those with two different values.
    """
    columns = rows.columns
    row = F.struct(*[F.col(c).alias(f"c{k}") for k, c in enumerate(columns)])
    ends = rows.select(_tests(columns, sets), row.alias("row")).groupBy("i", "mark_a", "mark_b").agg(F.min("row").alias("a"), F.max("row").alias("b"))

    def compared(k: int) -> Column:
        a, b = F.col(f"a.c{k}"), F.col(f"b.c{k}")
        return F.when(a == b, "same").when(a != b, "other").when(a.isNull() & b.isNull(), "none").otherwise("one")

    ways = ends.where(~F.col("a").eqNullSafe(F.col("b"))).select(F.array(*map(compared, range(len(columns)))).alias("way")).distinct().collect()
    of = lambda way, *kinds: frozenset(k for k, kind in enumerate(way) if kind in kinds)
    return {(of(r["way"], "same", "none"), of(r["way"], "same"), of(r["way"], "other")) for r in ways}


def _close_rows(rows: DataFrame, n_rows: int, wanted: int) -> DataFrame:
    """About ``wanted`` rows, with all rows of some values of each column that has many values."""
    slices = -(-n_rows * len(rows.columns) // wanted)
    values = rows.agg(*[F.approx_count_distinct(c).alias(c) for c in rows.columns]).first()
    chosen = [F.col(c).isNotNull() & (F.pmod(F.xxhash64(c), F.lit(slices)) == 0) for c in rows.columns if values[c] >= slices]
    return rows.where(reduce(Column.__or__, chosen, F.lit(False)))


def smallest_keys(rows: DataFrame, close_rows: int = CLOSE_ROWS) -> tuple[list[list[str]], set[tuple[str, str]]]:
    """All column sets that identify a row of ``rows``, which must be distinct, and lose that without any one column.

    Also gives the pairs of columns that were seen on the way not to depend: a value of the first with two of the second.
    """
    columns, n_rows = rows.columns, rows.count()
    candidates, free = {frozenset([k]) for k in range(len(columns))}, set()
    parts = [save_table(_close_rows(rows, n_rows, close_rows), "close-rows"), rows] if n_rows > close_rows else [rows]
    for part in parts:
        keys = set()
        while tests := sorted(candidates - keys, key=sorted):
            failed = _repeated(part, tests) if len(parts) > 1 and part is rows else tests
            pairs = _pairs(part, failed) if failed else set()
            for agreeing in {agreeing for agreeing, _, _ in pairs}:
                candidates = _narrowed(candidates, agreeing, len(columns))
            free |= {(columns[a], columns[b]) for _, same, other in pairs for a in same for b in other}
            keys = (keys | set(tests)) & candidates
    return [[columns[k] for k in sorted(key)] for key in sorted(keys, key=sorted)], free


def determined_columns(rows: DataFrame, free: set[tuple[str, str]] = frozenset()) -> list[tuple[str, str]]:
    """Pairs of columns in which no value of the first occurs with two values of the second, NULL left out.

    Pairs in ``free`` are known not to be among them. Values are compared by checksum within a value of the first.
    """
    columns = rows.columns
    open_pairs = {a: others for a in columns if (others := [b for b in columns if b != a and (a, b) not in free])}

    def of(first: str, others: list[str]) -> DataFrame:
        marks = [F.when(F.col(c).isNotNull(), F.xxhash64(c)) for c in others]
        varying = rows.where(F.col(first).isNotNull()).groupBy(first).agg(*[(F.min(m) < F.max(m)).alias(f"v{k}") for k, m in enumerate(marks)])
        broken = [F.coalesce(F.bool_or(f"v{k}"), F.lit(False)) for k in range(len(others))]
        return varying.agg(F.array(*broken).alias("broken")).select(F.lit(first).alias("first"), F.array(*map(F.lit, others)).alias("others"), "broken")

    found = reduce(DataFrame.unionByName, [of(a, others) for a, others in open_pairs.items()]).collect() if open_pairs else []
    return [(r["first"], other) for r in found for other, broken in zip(r["others"], r["broken"], strict=True) if not broken]


def keys_and_dependencies(table: DataFrame, close_rows: int = CLOSE_ROWS) -> list[tuple[str, str, str | None]]:
    """``(finding, columns, determines)`` of a table taken as a set of rows; none if it is empty."""
    rows = save_table(table.distinct(), "distinct-rows")
    if rows.isEmpty():
        return []
    keys, free = smallest_keys(rows, close_rows)
    return [("key", ",".join(key), None) for key in keys] + [("dependency", *pair) for pair in determined_columns(rows, free)]
