"""Histories over two time axes: what was believed, at any load time, to hold at any business time.

A row loaded late changes only the periods next to its business time. The changes of a key are therefore
replayed once in load order, and each period is given out with the stretch of load time in which the history
held it. The work per row doesn't grow with the number of load times, as rebuilding every past state would.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ledgerline.operators.latest import latest_per_key


class History:
    """The changes of one key known so far, in business-time order, and its periods with their first load time."""

    def __init__(self) -> None:
        self.times: list = []
        self.values: list = []
        self.standing: dict[tuple, object] = {}

    def periods_around(self, time) -> set[tuple]:
        """Periods ``(value, from, to)`` from the run of equal values before ``time`` to the one after it."""
        times, values = self.times, self.values
        first, last = max(bisect_left(times, time) - 1, 0), bisect_right(times, time)
        while first > 0 and values[first - 1] == values[first]:
            first -= 1
        while last < len(times) and (last == 0 or times[last - 1] <= time or values[last] == values[last - 1]):
            last += 1
        starts = [k for k in range(first, last) if k == first or values[k] != values[k - 1]]
        ends = [times[k] for k in starts[1:]] + [times[last] if last < len(times) else None]
        return {(values[k], times[k], end) for k, end in zip(starts, ends, strict=True)} if starts else set()

    def put(self, time, value) -> None:
        place = bisect_left(self.times, time)
        if place < len(self.times) and self.times[place] == time:
            self.values[place] = value
        else:
            self.times.insert(place, time)
            self.values.insert(place, value)

    def load(self, loaded, changes: Iterator[tuple]) -> list[tuple]:
        """Take up all changes ``(time, value)`` of one load time; returns the periods that end with it."""
        gone: dict[tuple, object] = {}
        for time, value in changes:
            before = self.periods_around(time)
            self.put(time, value)
            after = self.periods_around(time)
            for period in before - after:
                known_from = self.standing.pop(period)
                if known_from != loaded:
                    gone[period] = known_from
            for period in after - before:
                self.standing[period] = gone.pop(period, loaded)
        return [(*period, known_from, loaded) for period, known_from in gone.items()]


def bitemporal_history(changes: DataFrame, key: str, time: str, value: str, loaded: str = "load_dttm", source: str = "source_id") -> DataFrame:
    """``(key, value, valid_from_dttm, valid_to_dttm, known_from_dttm, known_to_dttm)`` from a change log.

    For every load time L, the rows with ``known_from_dttm <= L`` that aren't known to have ended by then are the
    validity periods built from the changes loaded by L. Of changes with equal key and time the one loaded last
    counts, then the one greatest in ``source`` and ``value``, NULL being least. A NULL value is like any other.
    Rows without a key or time are left out. A task holds the changes of one key at a time.
    """
    known = changes.where(F.col(key).isNotNull() & F.col(time).isNotNull() & F.col(loaded).isNotNull())
    rows = latest_per_key(known, [key, time, loaded], [source], payload=[value]).select(key, loaded, time, value)
    fields = {f.name: f.dataType for f in rows.schema}
    ends = ["valid_from_dttm", "valid_to_dttm", "known_from_dttm", "known_to_dttm"]
    schema = StructType([StructField(key, fields[key]), StructField(value, fields[value])] + [StructField(c, fields[time]) for c in ends])

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types: list[pa.DataType] = []

        def in_order() -> Iterator[tuple]:
            for batch in batches:
                types[:] = [batch.schema.field(c).type for c in (key, value, time, time, time, time)]
                yield from zip(*(batch[c].to_pylist() for c in (key, loaded, time, value)), strict=True)

        found: list[tuple] = []
        for name, of_key in groupby(in_order(), itemgetter(0)):
            history = History()
            for at, of_load in groupby(of_key, itemgetter(1)):
                found += [(name, *row) for row in history.load(at, ((r[2], r[3]) for r in of_load))]
            found += [(name, *period, known_from, None) for period, known_from in history.standing.items()]
            if len(found) > 10_000:
                yield as_batch(found, types)
                found = []
        if found:
            yield as_batch(found, types)

    def as_batch(found: Sequence[tuple], types: list[pa.DataType]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], schema.names)

    return rows.repartition(key).sortWithinPartitions(key, loaded, time).mapInArrow(replay, schema)
