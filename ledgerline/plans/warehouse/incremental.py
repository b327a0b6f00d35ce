"""Incremental maintenance of warehouse tables from new deliveries.

``merge_activity_history`` merges newly loaded customer changes into an existing activity
history: the raw change log is kept beside the history, and only customers touched by the batch
are rebuilt from their full log, so a change dated before the latest known one is placed in
time. ``apply_rental_batch`` maintains the current-rentals table from batches that the caller
names, recording which were applied so that a restart skips them. Both tables are partitioned,
and a new state keeps the files of every partition that the batch doesn't touch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.config import new_work_dir
from ledgerline.functions.dates import month_label, ntz_literal
from ledgerline.plans.warehouse.feeds import RENT_COLUMNS, latest_rentals
from ledgerline.plans.warehouse.vault import sat_customer_isactive
from ledgerline.sources import versioned
from ledgerline.sources.tables import TableFolder

DEFAULT_CUTOFF = dt.datetime(2026, 1, 1)

HISTORY_INCREMENTAL_MERGE_SQL = """WITH win AS (
    SELECT * FROM renter_feed
    QUALIFY row_number() OVER (PARTITION BY customer_no, changed_at ORDER BY load_dttm DESC, source_id DESC, isactive DESC) = 1
),
marked AS (
    SELECT *, row_number() OVER w AS rn, lag(isactive) OVER w AS prev
    FROM win WINDOW w AS (PARTITION BY customer_no ORDER BY changed_at)
)
SELECT customer_no, isactive, changed_at AS valid_from_dttm,
       lead(changed_at) OVER (PARTITION BY customer_no ORDER BY changed_at) AS valid_to_dttm
FROM marked WHERE rn = 1 OR prev IS DISTINCT FROM isactive"""

RENTAL_CURRENT_UPSERT_SQL = """
SELECT rent_code, customer_no, car_code, rent_cost, rent_start_dttm, rent_end_dttm, load_dttm FROM rent_feed
QUALIFY row_number() OVER (PARTITION BY rent_code ORDER BY load_dttm DESC, source_id DESC,
    customer_no DESC, car_code DESC, rent_cost DESC, rent_start_dttm DESC, rent_end_dttm DESC) = 1"""


def merge_activity_history(spark: SparkSession, root: str, batch: DataFrame, batch_id: str | None = None, groups: int = 32) -> str:
    """Merge a batch of customer changes into the history kept under ``root``; returns the version.

    Log and history are partitioned by ``groups`` groups of customers, which must stay the same. Merging the same
    batch again leaves the history unchanged, since the change log is a set and the rebuilt customers are a
    function of it.
    """
    version = versioned.next_version(spark, root, batch_id)
    group = F.pmod(F.xxhash64("customer_no"), F.lit(groups)).cast("string")
    touched = {r[0] for r in batch.select(group).distinct().collect()}
    log, history = (versioned.read_partitioned(spark, root, table, parts=touched) for table in ("changes", "history"))
    priors = {table: versioned.read_manifest(spark, root, table) for table in ("changes", "history")}
    changes = batch if log is None else log.unionByName(batch.select(*log.columns))
    paths = versioned.write_partitioned(changes.distinct().withColumn("customer_group", group), root, version, "changes", "customer_group", priors["changes"])
    if touched:
        customers = batch.select("customer_no").distinct()
        changes = spark.read.parquet(*[paths[t] for t in sorted(touched)])
        rebuilt = sat_customer_isactive(changes.join(customers, "customer_no", "left_semi"))
        merged = rebuilt if history is None else history.join(customers, "customer_no", "left_anti").unionByName(rebuilt)
        versioned.write_partitioned(merged.withColumn("customer_group", group), root, version, "history", "customer_group", priors["history"])
    else:
        versioned.write_manifest(spark, root, version, "history", priors["history"])
    versioned.commit(spark, root, version)
    return version


def read_activity_history(spark: SparkSession, root: str) -> DataFrame:
    history = versioned.read_partitioned(spark, root, "history")
    return sat_customer_isactive(spark.createDataFrame([], schemas.RENTER_FEED)) if history is None else history


def history_after_cutoff_merge(spark: SparkSession, renter_feed: DataFrame, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Build the history from deliveries loaded before ``cutoff``, then merge the rest."""
    moment = ntz_literal(cutoff)
    merge_activity_history(spark, root, renter_feed.where(F.col("load_dttm") < moment))
    merge_activity_history(spark, root, renter_feed.where(F.col("load_dttm") >= moment))
    return read_activity_history(spark, root).select("customer_no", "isactive", "valid_from_dttm", "valid_to_dttm")


CURRENT_COLUMNS = ["rent_code", *RENT_COLUMNS]


def merge_rentals(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Current rentals after a batch: per rent_code the delivery with the greatest load time."""
    rows = batch.select(*CURRENT_COLUMNS)
    if current is not None:
        rows = current.select(*CURRENT_COLUMNS).unionByName(rows)
    return latest_rentals(rows).select(*CURRENT_COLUMNS)


def apply_rental_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: str) -> DataFrame:
    """Merge a batch of deliveries into the current-rentals table and return the table.

    The table is partitioned by month of the rental's start. Applied batch ids are part of the table's state; a batch whose id is among them changes nothing.
    """
    applied = versioned.read_current(spark, root, "applied")
    if applied is None or applied.where(F.col("batch") == batch_id).isEmpty():
        version = versioned.next_version(spark, root, batch_id)
        prior, log = versioned.read_manifest(spark, root, "current"), spark.createDataFrame([(batch_id,)], "batch string")
        month = month_label("rent_start_dttm")
        # A correction may move a rental to another month, so the months that hold the batch's rentals count as well.
        held = read_current_rentals(spark, root).join(batch.select("rent_code").distinct(), "rent_code", "left_semi")
        touched = {r[0] for r in batch.select(month).union(held.select(month)).distinct().collect()}
        merged = merge_rentals(versioned.read_partitioned(spark, root, "current", parts=touched), batch).withColumn("start_month", month)
        untouched = {m: path for m, path in prior.items() if m not in touched}
        versioned.write_partitioned(merged, root, version, "current", "start_month", untouched)
        versioned.write_state(log if applied is None else applied.unionByName(log), root, version, "applied")
        versioned.commit(spark, root, version)
    return read_current_rentals(spark, root)


def read_current_rentals(spark: SparkSession, root: str) -> DataFrame:
    current = versioned.read_partitioned(spark, root, "current")
    return (spark.createDataFrame([], schemas.RENT_FEED) if current is None else current).select(*CURRENT_COLUMNS)


def run_history_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return history_after_cutoff_merge(spark, t.renter_feed, new_work_dir(spark, "activity_history"))


def run_rental_current_upsert(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    root, moment = new_work_dir(spark, "current_rentals"), ntz_literal(DEFAULT_CUTOFF)
    apply_rental_batch(spark, root, t.rent_feed.where(F.col("load_dttm") < moment), "until the cutoff")
    current = apply_rental_batch(spark, root, t.rent_feed.where(F.col("load_dttm") >= moment), "since the cutoff")
    return current.select("rent_code", "customer_no", "car_code", "rent_cost", "rent_start_dttm", "rent_end_dttm", "load_dttm")
