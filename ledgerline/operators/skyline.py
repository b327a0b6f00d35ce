"""Rows that no other row beats on several measures at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def unbeaten(points: np.ndarray) -> np.ndarray:
    """Positions of the rows that no row equals or undercuts everywhere while undercutting somewhere."""
    order = np.lexsort(points.T[::-1])  # a row can only be beaten by one before it
    kept = np.empty(len(points), np.int64)
    n = 0
    for place in order:
        better = points[kept[:n]]
        if not ((better <= points[place]).all(axis=1) & (better < points[place]).any(axis=1)).any():
            kept[n] = place
            n += 1
    return np.sort(kept[:n])


def skyline(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """The rows that no other row beats: as low in each of ``measures`` and lower in one.

    ``measures`` are whole numbers without NULL; take the negative of what should be high. Equal rows don't beat
    each other. Every task keeps the unbeaten rows of its own part, and one task merges what they kept: a row that
    is beaten at all is beaten by an unbeaten one, so few rows meet there.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if best is None else pa.concat_tables([best, pa.Table.from_batches([batch])])
            best = table.take(unbeaten(np.column_stack([table[m].to_numpy().astype(np.int64) for m in measures])))
        if best is not None:
            yield from best.to_batches()

    local = rows.mapInArrow(keep, rows.schema)
    return local.repartition(1).mapInArrow(keep, rows.schema)
