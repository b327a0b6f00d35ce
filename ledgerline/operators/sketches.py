"""Approximate aggregates with stated error bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, keys: Sequence[str], value: str, name: str, log_entries: int = 14) -> DataFrame:
    """Distinct count of ``value`` per key, by theta sketches.

    A sketch keeps up to two to the power ``log_entries`` hashes, so counts below that are exact and greater
    ones are off by about one per cent. Sketches of small groups stay small, and they are merged before and
    after one shuffle, so a hot key costs no more than any other. Values are hashed first, as sketches leave out
    empty strings.
    """
    sketch = F.theta_sketch_agg(F.xxhash64(value), log_entries)
    return df.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.theta_sketch_estimate(sketch).cast("long").alias(name))


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, quantiles: dict[str, float], accuracy: int = 10000
) -> DataFrame:
    """Greenwald-Khanna quantiles per key; each result is an observed value whose rank is
    within ``n / accuracy`` of the exact rank."""
    qs = list(quantiles.values())
    agg = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(value).alias("n_values"), F.percentile_approx(value, qs, accuracy).alias("_q")
    )
    return agg.select(*keys, "n_values", *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)])


def top_counts(df: DataFrame, key: str, k: int, name: str) -> DataFrame:
    """The ``k`` keys with most rows and their row counts.

    Counts are combined map-side; ``orderBy().limit()`` is planned as a top-k, so only ``k``
    rows per task reach the final step. Ties at the cut go to the smaller key.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return counts.orderBy(F.col(name).desc(), F.col(key)).limit(k)
