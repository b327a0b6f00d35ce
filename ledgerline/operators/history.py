"""Change histories: validity intervals (SCD type 2) and current rows with their run start.

Histories are built from the whole change log of a key, never from load order, so a late
change is placed at its business time and can split or merge periods. Equal business times
are first resolved to one winner by an aggregation; the interval windows then run over the
distinct versions of each key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.latest import latest_per_key


def _null_safe_equal(a: Sequence[Column], b: Sequence[Column]) -> Column:
    cond = F.lit(True)
    for x, y in zip(a, b):
        cond = cond & x.eqNullSafe(y)
    return cond


def validity_intervals(
    changes: DataFrame,
    keys: Sequence[str],
    ts: str,
    values: Sequence[str],
    tie_order: Sequence[str] = ("load_dttm", "source_id"),
    carry: Sequence[str] = ("load_dttm", "source_id"),
    valid_from: str = "valid_from_dttm",
    valid_to: str = "valid_to_dttm",
) -> DataFrame:
    """Half-open validity intervals from a change log.

    Per key and ``ts`` the row greatest in ``tie_order`` wins. In ``ts`` order, a winner whose
    ``values`` equal the previous winner's (NULL equals NULL) is dropped: it starts no new
    period. Each kept row is valid from its ``ts`` to the next kept row's ``ts``; the last
    is open (NULL). Intervals of a key never overlap and leave no gaps. Changes are dealt out by
    key once, and every later step keeps that partitioning.
    """
    keys = list(keys)
    payload = list(dict.fromkeys([*values, *carry]))
    winners = latest_per_key(changes.repartition(*keys), [*keys, ts], [*tie_order], payload=payload)
    in_time = Window.partitionBy(*keys).orderBy(ts)
    before = F.lag(F.struct(*values)).over(in_time)
    marked = winners.withColumn("_before", before)
    same = _null_safe_equal([F.col(v) for v in values], [F.col(f"_before.{v}") for v in values])
    kept = marked.where(F.col("_before").isNull() | ~same)
    return kept.select(
        *keys,
        *values,
        F.col(ts).alias(valid_from),
        F.lead(ts).over(in_time).alias(valid_to),
        *[c for c in carry if c not in values],
    )


def current_with_run_start(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    meta: Sequence[str] = ("load_dttm", "source_id"),
) -> DataFrame:
    """Current values per key, with the metadata of the first row of their final unbroken run.

    Rows are ordered by ``order``, then by ``values``, so that the order is total; the current values are those of the
    last row. The final run is the trailing stretch of rows whose ``values`` equal the current ones (NULL equals
    NULL), so rows that change nothing never move ``meta``. Rows are dealt out by key once. Of each key only the rows
    that begin a run are kept, and the last of them is the result.
    """
    keys, values, meta = list(keys), list(values), list(meta)
    in_order = Window.partitionBy(*keys).orderBy(*order, *values, *meta)
    marked = rows.repartition(*keys).withColumns({"_before": F.lag(F.struct(*values)).over(in_order), "_place": F.row_number().over(in_order)})
    same = _null_safe_equal([F.col(v) for v in values], [F.col(f"_before.{v}") for v in values])
    begun = marked.where(F.col("_before").isNull() | ~same)
    return latest_per_key(begun, keys, ["_place"], payload=list(dict.fromkeys([*values, *meta])))
