"""One row per key chosen by an ordering: latest delivery, first arrival.

These are aggregations (``max``/``min`` over a struct whose leading fields are the
ordering), not windows: Spark combines them map-side before the shuffle, so a key that
holds a large share of the rows is reduced in every task instead of landing whole in one.
The remaining columns follow the ordering fields in the struct, which makes the choice
deterministic even when the ordering ties.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], agg, payload: Sequence[str] | None) -> DataFrame:
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    if payload is None:
        payload = [c for c in df.columns if c not in keys]
    ordering = [o.alias(f"_o{i}") for i, o in enumerate(order_cols)]
    body = [F.col(c).alias(c) for c in payload]
    picked = df.groupBy(*keys).agg(agg(F.struct(*ordering, *body)).alias("_w"))
    return picked.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in payload])


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], payload: Sequence[str] | None = None
) -> DataFrame:
    """For each key the row greatest in ``order`` (then in the remaining columns)."""
    return _pick(df, keys, order, F.max, payload)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], payload: Sequence[str] | None = None
) -> DataFrame:
    """For each key the row least in ``order`` (then in the remaining columns)."""
    return _pick(df, keys, order, F.min, payload)


def first_arrival(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Least ``load_dttm`` per key with that row's ``source_id`` (ties: smallest source)."""
    return (
        df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
        .groupBy(*keys)
        .agg(F.min(F.struct("load_dttm", "source_id")).alias("_f"))
        .select(*keys, F.col("_f.load_dttm").alias("load_dttm"), F.col("_f.source_id").alias("source_id"))
    )
