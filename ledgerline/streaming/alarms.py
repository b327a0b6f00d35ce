"""Alarms for rentals whose car was opened but not closed within a day.

Opens are joined with the closes that follow them within a day; an open without one becomes an alarm. Both sides
arrive late by up to a day, so an open is decided once the stream's clock, the greatest ``load_dttm`` seen, is
two days past it. What is decided is forgotten, as are closes that no undecided open can reach: the state
holds two days of events however long the stream runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import new_work_dir
from ledgerline.functions.dates import ntz_epoch_micros, ntz_literal
from ledgerline.plans.warehouse.feeds import car_events
from ledgerline.sources import versioned
from ledgerline.sources.tables import TableFolder
from ledgerline.streaming.common import run_until_caught_up, start

DAY = "INTERVAL 24 HOURS"
TWO_DAYS = "INTERVAL 48 HOURS"
ALARMS = "rent_code string, opened_at timestamp_ntz, place string"

UNCLOSED_RENTAL_ALARMS_STREAMING_SQL = r"""WITH ev AS (
    SELECT rent_code, lower(regexp_replace(event_kind, '^\s+|\s+$', '', 'g')) AS kind, place, event_dttm, load_dttm
    FROM rent_events WHERE load_dttm <= event_dttm + INTERVAL 24 HOUR
)
SELECT o.rent_code, o.event_dttm AS opened_at, o.place FROM ev o
WHERE o.kind = 'open' AND (SELECT max(load_dttm) FROM rent_events) > o.event_dttm + INTERVAL 48 HOUR
  AND NOT EXISTS (SELECT 1 FROM ev c WHERE c.kind = 'close' AND c.rent_code = o.rent_code
                  AND c.event_dttm > o.event_dttm AND c.event_dttm <= o.event_dttm + INTERVAL 24 HOUR)
QUALIFY row_number() OVER (PARTITION BY o.rent_code, o.event_dttm ORDER BY o.load_dttm DESC, o.place NULLS LAST) = 1"""


def one_per_opening(opens: DataFrame) -> DataFrame:
    """One row per rental and time: the delivery loaded last, then the smallest known place."""
    first = F.min(F.struct((-ntz_epoch_micros(F.col("load_dttm"))).alias("age"), F.col("place").isNull().alias("unknown"), "place", "load_dttm"))
    return opens.groupBy("rent_code", "opened_at").agg(first.alias("o")).select("rent_code", "opened_at", "o.place", "o.load_dttm")


def without_close(opens: DataFrame, closes: DataFrame) -> DataFrame:
    """Opens that no close of the same rental follows within a day."""
    follows = (closes["rent_code"] == opens["rent_code"]) & (closes["closed_at"] > opens["opened_at"]) & (closes["closed_at"] <= opens["opened_at"] + F.expr(DAY))
    return opens.join(closes, follows, "left_anti")


def maintain_alarms(event_stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Raise each alarm once, in the micro-batch that decides it; state, alarms and late events live under ``root``.

    The stream must deliver rows in the order of ``load_dttm``, in batches of any size. An event that is loaded
    over a day after it happened doesn't count and goes to the table of late events. A replayed batch
    changes nothing, so a restart from the checkpoint neither loses nor repeats alarms.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark, version = batch.sparkSession, batch_id + 1
        if (versioned.current_version(spark, root) or 0) >= version:
            return
        state = {name: versioned.read_current(spark, root, name) for name in ("clock", "unclosed", "closes")}
        before = state["clock"].first()["clock"] if state["clock"] is not None else None
        seen = batch.agg(F.max("load_dttm").alias("clock")).first()["clock"]
        clock = max((c for c in (before, seen) if c is not None), default=None)

        events = car_events(batch)
        counts = F.col("load_dttm") <= F.col("event_dttm") + F.expr(DAY)
        if before is not None:  # older events are decided
            counts = counts & (F.col("event_dttm") + F.expr(TWO_DAYS) >= ntz_literal(before))
        events.where(~F.coalesce(counts, F.lit(False))).write.mode("overwrite").parquet(f"{root}/late/batch={batch_id}")
        events = events.where(counts)
        opens = events.where("kind = 'open'").select("rent_code", F.col("event_dttm").alias("opened_at"), "place", "load_dttm")
        closes = events.where("kind = 'close'").select("rent_code", F.col("event_dttm").alias("closed_at"))
        if before is not None:
            opens = opens.unionByName(state["unclosed"].where(F.col("opened_at") + F.expr(TWO_DAYS) >= ntz_literal(before)))
            closes = closes.unionByName(state["closes"])
        undecided = F.lit(True) if clock is None else F.col("closed_at") + F.expr(TWO_DAYS) > ntz_literal(clock)
        unclosed = spark.read.parquet(versioned.write_state(without_close(one_per_opening(opens), closes), root, version, "unclosed"))
        due = F.lit(False) if clock is None else F.col("opened_at") + F.expr(TWO_DAYS) < ntz_literal(clock)
        versioned.write_state(unclosed.where(due).select("rent_code", "opened_at", "place"), root, version, "alarms")
        versioned.write_state(closes.distinct().where(undecided), root, version, "closes")
        versioned.write_state(spark.createDataFrame([(clock,)], "clock timestamp_ntz"), root, version, "clock")
        versioned.commit(spark, root, version)

    return start(event_stream.writeStream.foreachBatch(merge), checkpoint, available_now)


def raised_alarms(spark: SparkSession, root: str) -> DataFrame:
    """All alarms of the committed batches."""
    last = versioned.current_version(spark, root) or 0
    batches = [spark.read.schema(ALARMS).parquet(versioned.state_path(root, v, "alarms")) for v in range(1, last + 1)]
    return reduce(DataFrame.unionByName, batches, spark.createDataFrame([], ALARMS))


def run_unclosed_rental_alarms_streaming(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_dir(spark, "rental_alarms")
    run_until_caught_up(maintain_alarms(TableFolder(spark, folder).stream("rent_events"), f"{root}/table", f"{root}/checkpoint"))
    return raised_alarms(spark, f"{root}/table")
