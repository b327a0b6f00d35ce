"""As-of lookup: the version of a key valid at a row's time.

A range join (``from <= ts < to``) on the key alone compares each row with every version
of its key, which for a busy key is a large fan-out in one task. Closed versions are
therefore spread over calendar buckets (``unit``: day or month) so the lookup becomes an
equi-join on ``(key, bucket)`` followed by the range test; each version is repeated only
over the buckets it spans. The open version of each key (``to`` NULL) is one row per key and
is matched by a second equi-join on the key; Spark's adaptive execution broadcasts it when
small and splits skewed partitions otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _bucket(c, unit: str):
    day = F.to_date(c)
    return F.trunc(day, "month") if unit == "month" else day


def lookup_as_of(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    ts: str,
    take: dict[str, str],
    valid_from: str = "valid_from_dttm",
    valid_to: str = "valid_to_dttm",
    unit: str = "month",
) -> DataFrame:
    """Add ``take`` columns (``{history_col: output_name}``) of the version valid at ``ts``.

    Versions of a key must not overlap (as built by ``validity_intervals``). Every input row
    is kept once; the added columns are NULL when no version covers ``ts`` (unknown key, or
    ``ts`` before the first version).
    """
    keys = list(keys)
    step = F.expr(f"INTERVAL 1 {unit.upper()}")
    hist = history.select(*keys, valid_from, valid_to, *take.keys())
    closed = (
        hist.where(F.col(valid_to).isNotNull())
        .withColumn(
            "_b",
            F.explode(F.sequence(_bucket(F.col(valid_from), unit), _bucket(F.col(valid_to), unit), step)),
        )
        .select(
            *[F.col(k).alias(f"_ck_{k}") for k in keys],
            "_b",
            F.col(valid_from).alias("_c_from"),
            F.col(valid_to).alias("_c_to"),
            *[F.col(c).alias(f"_c_{c}") for c in take],
        )
    )
    opened = hist.where(F.col(valid_to).isNull()).select(
        *[F.col(k).alias(f"_ok_{k}") for k in keys],
        F.col(valid_from).alias("_o_from"),
        *[F.col(c).alias(f"_o_{c}") for c in take],
    )
    left = df.withColumn("_b_left", _bucket(F.col(ts), unit))
    cond_closed = [left[k] == closed[f"_ck_{k}"] for k in keys] + [
        left["_b_left"] == closed["_b"],
        closed["_c_from"] <= left[ts],
        left[ts] < closed["_c_to"],
    ]
    step1 = left.join(closed, cond_closed, "left")
    cond_open = [step1[k] == opened[f"_ok_{k}"] for k in keys] + [opened["_o_from"] <= step1[ts]]
    step2 = step1.join(opened, cond_open, "left")
    found_closed = F.col("_c_from").isNotNull()
    out = step2.select(
        *df.columns,
        *[F.when(found_closed, F.col(f"_c_{c}")).otherwise(F.col(f"_o_{c}")).alias(name) for c, name in take.items()],
    )
    return out

