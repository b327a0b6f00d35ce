"""Hourly rental starts from the streaming rental feed, accepting deliveries up to a day late.

A delivery belongs to the one-hour window of its ``rent_start_dttm`` and counts only if its
``load_dttm`` is at most 24 hours after the window's end; later deliveries go to a side
table. Because lateness is judged on each delivery's own ``load_dttm``, the final counts do
not depend on arrival order. Each batch merges its on-time ``(window, rent_code)`` pairs into
the window state. A window is emitted when the stream's clock (the greatest ``load_dttm`` seen) passes its
lateness limit, and again, corrected, if a delivery that counts arrives after that.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import new_work_dir
from ledgerline.functions.dates import ntz_hour_start, ntz_literal
from ledgerline.sources import versioned
from ledgerline.sources.tables import TableFolder
from ledgerline.streaming.common import run_until_caught_up, start

LATENESS = "INTERVAL 24 HOURS"
EMITTED = "window_start timestamp_ntz, window_end timestamp_ntz, n_rentals long, emitted_in_batch int"

HOURLY_RENTAL_STARTS_WINDOWED_SQL = """WITH t AS (SELECT rent_code, date_trunc('hour', rent_start_dttm) AS ws, load_dttm FROM rent_feed)
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, count(DISTINCT rent_code) AS n_rentals
FROM t WHERE load_dttm <= ws + INTERVAL 25 HOUR GROUP BY ws"""


def hour_start(ts: F.Column) -> F.Column:
    """Start of the hour of a timestamp without time zone."""
    return ntz_hour_start(ts)


def assign_windows(rentals: DataFrame) -> DataFrame:
    start_ = hour_start(F.col("rent_start_dttm"))
    return (
        rentals.withColumn("window_start", start_)
        .withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR"))
        .withColumn("on_time", F.col("load_dttm") <= F.col("window_end") + F.expr(LATENESS))
    )


def window_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("n_rentals"))


def maintain_hourly_starts(rent_stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Run the windowed count; state, emitted windows and late deliveries live under ``root``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = batch_id + 1
        if (versioned.current_version(spark, root) or 0) >= version:
            return
        tagged = assign_windows(batch)
        pairs = tagged.where("on_time").select("window_start", "window_end", "rent_code").withColumn("window_day", F.to_date("window_start"))
        late = tagged.where(~F.col("on_time")).select("rent_code", "rent_start_dttm", "load_dttm", "source_id", "window_start")
        late.write.mode("overwrite").parquet(f"{root}/late/batch={batch_id}")
        late.agg(F.count("*").alias("n_late")).write.mode("overwrite").parquet(f"{root}/late_counts/batch={batch_id}")

        # Pairs and emissions are partitioned by the window's day; only days named by this batch are rewritten.
        days = {str(r[0]) for r in pairs.select("window_day").distinct().collect()}
        manifest = versioned.read_manifest(spark, root, "pairs")
        prior = versioned.read_partitioned(spark, root, "pairs", parts=days)
        merged = pairs if prior is None else prior.unionByName(pairs.drop("window_day")).withColumn("window_day", F.to_date("window_start"))
        manifest = versioned.write_partitioned(merged.distinct(), root, version, "pairs", "window_day", manifest)

        clock_prior = versioned.read_current(spark, root, "clock")
        before = clock_prior.first()["clock"] if clock_prior is not None else None
        now = max((c for c in (before, batch.agg(F.max("load_dttm")).first()[0]) if c is not None), default=None)
        versioned.write_state(spark.createDataFrame([(now,)], "clock timestamp_ntz"), root, version, "clock")

        # A window can be new or have changed only on a day of this batch or one whose limit the clock has just passed.
        passed = {d for d in manifest if now is not None and (before is None or d >= str((before - dt.timedelta(days=2)).date())) and d <= str(now.date())}
        emit(spark, version, [manifest[d] for d in sorted((days | passed) & manifest.keys())], (days | passed), now)
        versioned.commit(spark, root, version)

    def emit(spark: SparkSession, version: int, paths: list[str], days: set[str], now) -> None:
        """Emit windows past their limit whose count was never emitted or has changed since."""
        known = versioned.read_partitioned(spark, root, "emitted", parts=days)
        if known is None:
            known = spark.createDataFrame([], EMITTED)
        last = known.groupBy("window_start").agg(F.max_by("n_rentals", "emitted_in_batch").alias("last"))
        counts = window_counts(spark.read.parquet(*paths)) if paths else known.select("window_start", "window_end", "n_rentals")
        due = counts.where(F.col("window_end") + F.expr(LATENESS) < ntz_literal(now)) if now is not None else counts.limit(0)
        news = due.join(last, "window_start", "left").where(~F.col("n_rentals").eqNullSafe(F.col("last"))).drop("last")
        rows = known.unionByName(news.withColumn("emitted_in_batch", F.lit(version - 1)))
        # Days without news keep their files.
        changed = spark.read.parquet(versioned.write_state(rows.withColumn("window_day", F.to_date("window_start")), root, version, "emissions"))
        renewed = changed.where(F.col("emitted_in_batch") == version - 1).select("window_day").distinct()
        manifest = versioned.read_manifest(spark, root, "emitted")
        versioned.write_partitioned(changed.join(renewed, "window_day", "left_semi"), root, version, "emitted", "window_day", manifest)

    return start(rent_stream.writeStream.foreachBatch(merge), checkpoint, available_now)


def hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every window from all on-time deliveries seen so far."""
    pairs = versioned.read_partitioned(spark, root, "pairs")
    if pairs is None:
        pairs = spark.createDataFrame([], "window_start timestamp_ntz, window_end timestamp_ntz, rent_code string")
    return window_counts(pairs)


def emitted_windows(spark: SparkSession, root: str) -> DataFrame:
    """Every emission of every window; the one of the latest batch holds."""
    emitted = versioned.read_partitioned(spark, root, "emitted")
    return spark.createDataFrame([], EMITTED) if emitted is None else emitted


def late_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(batch, n_late)``: deliveries that came too late, for each micro-batch."""
    return spark.read.schema("n_late long, batch int").parquet(f"{root}/late_counts").select("batch", "n_late")


def run_hourly_rental_starts_windowed(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    root = new_work_dir(spark, "hourly_starts")
    run_until_caught_up(maintain_hourly_starts(t.stream("rent_feed"), f"{root}/table", f"{root}/checkpoint"))
    return hourly_counts(spark, f"{root}/table")
