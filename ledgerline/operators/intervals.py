"""Time intervals: splitting by calendar day and counting without pairing rows.

Comparing every interval of a key with every other is quadratic in the size of the key,
and the busiest key is the one that matters. Counts such as "how many intervals of this key
start before t" are instead read from running totals on two levels: totals per ``(key, day)`` are accumulated
over days (one small window per key over its days), and the remainder within a day comes from
a running total over that ``(key, day)`` alone. No group larger than one key-day is ever
gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.numeric import hours_between


def split_by_day(df: DataFrame, start: str, end: str, day: str = "day", hours: str = "covered_hours") -> DataFrame:
    """One row per calendar day touched by ``[start, end)`` with the hours covered that day.

    Rows need ``end > start``; a day is included only when its covered time is positive.
    """
    last_instant = F.col(end) - F.expr("INTERVAL 1 MICROSECOND")
    days = df.withColumn(day, F.explode(F.sequence(F.to_date(start), F.to_date(last_instant))))
    day_start = F.col(day).cast("timestamp_ntz")
    day_end = F.date_add(F.col(day), 1).cast("timestamp_ntz")
    lo = F.greatest(F.col(start), day_start)
    hi = F.least(F.col(end), day_end)
    return days.withColumn(hours, hours_between(lo, hi))


def running_totals(events: DataFrame, keys: Sequence[str], at: str, then: str, sums: Sequence[str], marks: Sequence[str] = ()) -> DataFrame:
    """Add to each event totals over the events of its key up to it, in order of ``at``, then ``then``.

    A column ``c`` of ``sums`` gives ``c_upto`` and, over all events of the key, ``c_all``. A column of
    ``marks`` gives ``c_upto`` as an exclusive or. Events without a key or a time are left out.
    """
    keys = list(keys)
    fold = dict.fromkeys(sums, F.sum) | dict.fromkeys(marks, F.bit_xor)
    rows = events.where(F.col(at).isNotNull()).withColumn("_day", F.to_date(at))
    of_key = Window.partitionBy(*keys)
    earlier = of_key.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(*keys, "_day").agg(*[f(c).alias(c) for c, f in fold.items()]).select(
        *keys, "_day",
        *[F.coalesce(f(c).over(earlier), F.lit(0)).alias(f"_{c}_before") for c, f in fold.items()],
        *[F.sum(c).over(of_key).alias(f"{c}_all") for c in sums],
    )
    within = Window.partitionBy(*keys, "_day").orderBy(at, then).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = rows.withColumns({f"{c}_upto": f(c).over(within) for c, f in fold.items()}).join(before, [*keys, "_day"])
    upto = {f"{c}_upto": F.col(f"_{c}_before") + F.col(f"{c}_upto") for c in sums}
    upto |= {f"{c}_upto": F.col(f"_{c}_before").bitwiseXOR(F.col(f"{c}_upto")) for c in marks}
    return ranked.withColumns(upto).drop("_day", *[f"_{c}_before" for c in fold])


def overlap_counts(intervals: DataFrame, keys: Sequence[str], interval_id: str, start: str, end: str) -> DataFrame:
    """Number of other intervals of the same key that overlap each interval.

    Intervals are ``[start, end)`` with NULL ``end`` open-ended and ``end >= start``. Two intervals
    overlap when each starts before the other ends, so an interval overlaps those begun before its end,
    less those over by its start, less itself. An empty interval overlaps those begun and not over at
    its instant; it is one event, between the ends and the starts of that instant. Returns
    ``(keys, interval_id, n_overlaps)`` for every interval with a key and a start.
    """
    keys = list(keys)
    event = lambda at, begun, over, then: F.struct(F.col(at).alias("_at"), *[F.lit(v).alias(n) for n, v in (("_begun", begun), ("_over", over), ("_then", then))])
    events = F.when(F.col(start) == F.col(end), F.array(event(start, 1, 1, 1))).otherwise(F.array(event(end, 0, 1, 0), event(start, 1, 0, 2)))
    swept = running_totals(
        intervals.where(F.col(start).isNotNull())
        .select(*keys, interval_id, F.col(end).isNull().alias("_open"), F.explode(events).alias("_e"))
        .select(*keys, interval_id, "_open", "_e.*"),
        keys, "_at", "_then", ["_begun", "_over"],
    )
    at_end = F.when(F.col("_over") == 1, F.col("_begun_upto")).when(F.col("_open"), F.col("_begun_all")).otherwise(0)
    at_start = F.when(F.col("_begun") == 1, F.col("_over_upto")).otherwise(0) + (F.col("_then") == 2).cast("int")
    return swept.groupBy(*keys, interval_id).agg(F.sum(at_end - at_start).alias("n_overlaps"))


def next_later(rows: DataFrame, key: str, at: str, name: str) -> DataFrame:
    """``(key, at, name)``: for each distinct time of a key, the next later one, NULL after the last."""
    times = rows.where(F.col(at).isNotNull()).select(key, at).distinct().withColumn("_day", F.to_date(at))
    days = times.groupBy(key, "_day").agg(F.min(at).alias("_first"))
    later = days.select(key, "_day", F.lead("_first").over(Window.partitionBy(key).orderBy("_day")).alias("_later"))
    same_day = F.lead(at).over(Window.partitionBy(key, "_day").orderBy(at))
    return times.withColumn(name, same_day).join(later, [key, "_day"]).select(key, at, F.coalesce(name, "_later").alias(name))
