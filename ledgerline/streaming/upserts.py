"""Streams merged into tables by key: fine deliveries and rental car states.

Each micro-batch is merged into the previous table state and the result is written as the
state of that batch id. The merge rule is an order-independent "latest wins" aggregation,
so batches may arrive in any order and a replayed batch changes nothing. A batch already
committed (its state exists) is skipped on replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.config import new_work_dir
from ledgerline.functions.dates import month_label
from ledgerline.operators.history import current_with_run_start
from ledgerline.plans.warehouse.feeds import car_events
from ledgerline.plans.warehouse.vault import sat_customer_fine
from ledgerline.sources import versioned
from ledgerline.sources.tables import TableFolder
from ledgerline.streaming.common import run_until_caught_up, start

FINE_FEED_STREAMING_UPSERT_SQL = """
SELECT customer_no, fixed_dttm, fine_reason, place, is_paid, cost, load_dttm, source_id FROM fine_feed
QUALIFY row_number() OVER (PARTITION BY customer_no, fixed_dttm ORDER BY load_dttm DESC, is_paid DESC, source_id DESC,
    fine_reason DESC, place DESC, cost DESC) = 1"""

RENT_EVENTS_CURRENT_STATE_STREAMING_SQL = r"""WITH ev AS (
    SELECT DISTINCT rent_code, lower(regexp_replace(event_kind, '^\s+|\s+$', '', 'g')) AS kind, place, event_dttm, load_dttm, source_id
    FROM rent_events
),
ok AS (
    SELECT *, row_number() OVER (PARTITION BY rent_code ORDER BY event_dttm, load_dttm, source_id, place NULLS FIRST, kind) AS rn
    FROM ev WHERE kind IN ('open', 'close')
),
cur AS (
    SELECT rent_code, kind, place FROM ok
    QUALIFY row_number() OVER (PARTITION BY rent_code ORDER BY event_dttm DESC, load_dttm DESC, source_id DESC,
                               place DESC NULLS LAST, kind DESC) = 1
),
tagged AS (
    SELECT o.*, (o.kind = c.kind AND o.place IS NOT DISTINCT FROM c.place) AS same FROM ok o JOIN cur c USING (rent_code)
),
diff AS (SELECT rent_code, max(rn) AS d FROM tagged WHERE NOT same GROUP BY rent_code)
SELECT c.rent_code, c.kind AS state, c.place, min(t.event_dttm) AS state_since
FROM cur c JOIN tagged t USING (rent_code) LEFT JOIN diff USING (rent_code)
WHERE diff.d IS NULL OR t.rn > diff.d
GROUP BY c.rent_code, c.kind, c.place"""

FINE_COLUMNS = ["customer_no", "fixed_dttm", "fine_reason", "place", "is_paid", "cost", "load_dttm", "source_id"]


def _already_applied(spark: SparkSession, root: str, batch_id: int) -> bool:
    return (versioned.current_version(spark, root) or 0) >= batch_id + 1


def merge_fines(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Latest delivery per fine over the current table and a batch of deliveries."""
    rows = batch.select(*FINE_COLUMNS)
    if current is not None:
        rows = current.select(*FINE_COLUMNS).unionByName(rows)
    return sat_customer_fine(rows)


def _months(df: DataFrame, month: str) -> set[str]:
    return {r[0] for r in df.select(month).distinct().collect()}


def maintain_fine_satellite(fine_stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Upsert streaming fine deliveries into the fine event satellite kept under ``root``.

    The satellite is partitioned by month of ``fixed_dttm``. A batch reads and rewrites only
    the months its deliveries touch (mostly recent ones), not the whole table.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if _already_applied(spark, root, batch_id):
            return
        rows = batch.select(*FINE_COLUMNS).withColumn("fixed_month", month_label("fixed_dttm"))
        prior = versioned.read_manifest(spark, root, "s_customer_fine")
        current = versioned.read_partitioned(spark, root, "s_customer_fine", parts=_months(rows, "fixed_month"))
        merged = merge_fines(current, rows).withColumn("fixed_month", month_label("fixed_dttm"))
        versioned.write_partitioned(merged, root, batch_id + 1, "s_customer_fine", "fixed_month", prior)
        versioned.commit(spark, root, batch_id + 1)

    return start(fine_stream.writeStream.foreachBatch(merge), checkpoint, available_now)


def read_fine_satellite(spark: SparkSession, root: str) -> DataFrame:
    fines = versioned.read_partitioned(spark, root, "s_customer_fine")
    return spark.createDataFrame([], schemas.FINE_FEED).select(*FINE_COLUMNS) if fines is None else fines


EVENT_COLUMNS = ["rent_code", "kind", "place", "event_dttm", "load_dttm", "source_id"]


def current_car_state(events: DataFrame) -> DataFrame:
    """Per rental: state and place of its latest event, and since when that state holds.

    The latest event is the greatest by ``(event_dttm, load_dttm, source_id, place)``;
    ``state_since`` is the earliest event time of the trailing run of events with the same
    kind and place.
    """
    cur = current_with_run_start(
        events, ["rent_code"], ["event_dttm", "load_dttm", "source_id", "place"], ["kind", "place"], meta=["event_dttm"]
    )
    return cur.select("rent_code", F.col("kind").alias("state"), "place", F.col("event_dttm").alias("state_since"))


def maintain_car_state(event_stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Keep each rental's current car state while events arrive late and out of order.

    The event log of each rental is kept beside the state table; a batch rebuilds the state of
    the rentals it touches from their full log, so a late event inside a run is placed
    correctly, and leaves all other rentals' rows as they were. The log is partitioned by month,
    and a batch rewrites only the months of its events.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if _already_applied(spark, root, batch_id):
            return
        new_events = car_events(batch).select(*EVENT_COLUMNS)
        state = versioned.read_current(spark, root, "state")
        rows = new_events.withColumn("event_month", month_label("event_dttm"))
        prior = versioned.read_manifest(spark, root, "events")
        log = versioned.read_partitioned(spark, root, "events", parts=_months(rows, "event_month"))
        merged = new_events if log is None else log.select(*EVENT_COLUMNS).unionByName(new_events)
        merged = merged.distinct().withColumn("event_month", month_label("event_dttm"))
        paths = versioned.write_partitioned(merged, root, batch_id + 1, "events", "event_month", prior)
        events = spark.read.parquet(*paths.values()) if paths else new_events
        touched = new_events.select("rent_code").distinct()
        rebuilt = current_car_state(events.join(touched, "rent_code", "left_semi"))
        state_new = rebuilt if state is None else state.join(touched, "rent_code", "left_anti").unionByName(rebuilt)
        versioned.write_state(state_new, root, batch_id + 1, "state")
        versioned.commit(spark, root, batch_id + 1)

    return start(event_stream.writeStream.foreachBatch(merge), checkpoint, available_now)


def run_fine_feed_streaming_upsert(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    root = new_work_dir(spark, "fine_upsert")
    run_until_caught_up(maintain_fine_satellite(t.stream("fine_feed"), f"{root}/table", f"{root}/checkpoint"))
    return read_fine_satellite(spark, f"{root}/table").select(*FINE_COLUMNS)


def run_rent_events_current_state_streaming(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    root = new_work_dir(spark, "car_state")
    run_until_caught_up(maintain_car_state(t.stream("rent_events"), f"{root}/table", f"{root}/checkpoint"))
    return versioned.read_current(spark, f"{root}/table", "state")
