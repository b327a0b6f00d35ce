"""Joins, aggregates and filters of the regional reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.numeric import half_up_mean


def restrict_to(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Rows of ``df`` whose ``on`` appears in ``keys``; a key listed twice does not duplicate rows.

    A left-semi join: NULL keys match nothing.
    """
    return df.join(keys.select(on).where(F.col(on).isNotNull()), on, "left_semi").select(*df.columns)


def agg_min_avg_max(df: DataFrame, keys: Sequence[str], value: str, scale: int = 2) -> DataFrame:
    """Maximum, mean rounded half up to ``scale`` places, and minimum of ``value`` per key.

    NULL values are ignored; a key whose values are all NULL gets NULLs. The mean comes from
    the exact decimal sum and count, so it is exact at any row count.
    """
    v = F.col(value)
    return (
        df.groupBy(*keys)
        .agg(F.max(v).alias("max_value"), F.sum(v).alias("_sum"), F.count(v).alias("_n"), F.min(v).alias("min_value"))
        .select(*keys, "max_value", half_up_mean(F.col("_sum"), F.col("_n"), scale).alias("avg_value"), "min_value")
    )


def attach_group_extremes(df: DataFrame, keys: Sequence[str], value: str, lo: str, hi: str) -> DataFrame:
    """Put the group minimum and maximum of ``value`` on every row.

    Written as an aggregate joined back rather than an unordered window, so a group that is
    a large share of the data is reduced before the shuffle; the per-group result is small
    and the join becomes a broadcast when it fits.
    """
    ext = df.groupBy(*keys).agg(F.min(value).alias(lo), F.max(value).alias(hi))
    return df.join(ext, list(keys), "inner")


def arg_extremes(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    label: str,
    label_nulls_last: bool = True,
    low_value: str | None = None,
) -> DataFrame:
    """Per group the label at the greatest and at the least value, and both values.

    ``value`` gives the greatest (and, unless ``low_value`` names another column, the least)
    value of each row, so pre-aggregated rows carrying their own maximum and minimum can be
    used. Ties at an extreme go to the smallest label, a non-NULL label before NULL. One
    aggregation with ``min`` over ``(+-value, label IS NULL, label)`` structs, so it combines
    map-side. Rows whose value is NULL must be removed first.
    """
    hi = F.col(value)
    lo = F.col(low_value or value)
    lab = F.col(label)
    null_rank = lab.isNull() if label_nulls_last else F.lit(False)
    top = F.min(F.struct((-hi).alias("k"), null_rank.alias("n"), lab.alias("l")))
    bottom = F.min(F.struct(lo.alias("k"), null_rank.alias("n"), lab.alias("l")))
    return df.groupBy(*keys).agg(
        F.max(hi).alias("max_value"),
        F.min(lo).alias("min_value"),
        top.l.alias("max_label"),
        bottom.l.alias("min_label"),
    )


def rows_at_extremes(df: DataFrame, tests: Sequence[tuple[str, str]], label: str) -> DataFrame:
    """Distinct ``label`` values of rows whose column equals its whole-table extreme.

    ``tests`` holds ``(column, 'max' | 'min')`` pairs. All extremes come from one aggregation
    (one row), unpivoted into ``(test, value)`` rows; the input is unpivoted the same way and
    equi-joined to them on ``(test, value)``, a broadcast of at most ``len(tests)`` rows.
    Nothing is collected to the driver and no row is paired with another. NULLs take no
    part in an extreme and never qualify; ties all qualify; a label meeting several tests
    appears once.
    """
    names = [f"t{i}" for i in range(len(tests))]
    extremes = df.agg(*[getattr(F, how)(c).cast("double").alias(n) for n, (c, how) in zip(names, tests)])
    wanted = extremes.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("test"), F.col(n).alias("value")) for n in names])).alias("x")
    ).select("x.test", "x.value").where(F.col("value").isNotNull())
    candidates = df.select(
        label,
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("test"), F.col(c).cast("double").alias("value")) for n, (c, _) in zip(names, tests)])
        ).alias("x"),
    ).select(label, "x.test", "x.value")
    return candidates.join(F.broadcast(wanted), ["test", "value"], "inner").select(label).distinct()


def sort_rows(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    return df.orderBy(*order)


def preview_rows(df: DataFrame, order: Sequence[Column], n: int = 20) -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position ``pos``.

    ``orderBy().limit()`` is planned as a top-k (no full sort); the numbering window then
    runs over at most ``n`` rows.
    """
    from pyspark.sql import Window

    top = df.orderBy(*order).limit(n)
    return top.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("int"))
