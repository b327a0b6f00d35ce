"""Continuously maintained aggregates: watched-product price statistics and birth-month counts.

Spark's stateful aggregation keeps ``max``, ``min``, ``sum`` and ``count`` per key in the state
store; results are the same whatever the batch boundaries or arrival order, because each is
an order-independent merge. After every batch the complete (small) result is published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import new_work_dir
from ledgerline.functions.dates import epoch_days_to_date
from ledgerline.functions.numeric import half_up_mean
from ledgerline.functions.prices import parse_price
from ledgerline.plans.regional import BIRTHDAYS_BY_MONTH_SQL, PRICE_STATS_SQL
from ledgerline.sources.tables import TableFolder
from ledgerline.streaming.common import publish_snapshot, read_published, run_until_caught_up, start


# The streams end in the same results as their batch reports.
PRICE_STATS_STREAMING_SQL = PRICE_STATS_SQL
BIRTHDAYS_BY_MONTH_STREAMING_SQL = BIRTHDAYS_BY_MONTH_SQL


def price_stats_stream(price_stream: DataFrame, watch_products: DataFrame) -> DataFrame:
    """Streaming aggregate of parsed watched prices: per product max, min, exact sum and count."""
    watched = (
        price_stream.select("product_id", parse_price("price").alias("price"))
        .where(F.col("product_id").isNotNull())
        .join(watch_products.select("product_id").where(F.col("product_id").isNotNull()).distinct(), "product_id", "left_semi")
    )
    return watched.groupBy("product_id").agg(
        F.max("price").alias("_max"), F.min("price").alias("_min"), F.sum("price").alias("_sum"), F.count("price").alias("_n")
    )


def finish_price_stats(state: DataFrame) -> DataFrame:
    return state.select(
        "product_id",
        F.col("_max").cast("double").alias("max_price"),
        half_up_mean(F.col("_sum"), F.col("_n")).cast("double").alias("avg_price"),
        F.col("_min").cast("double").alias("min_price"),
    )


def maintain_price_stats(
    price_stream: DataFrame, watch_products: DataFrame, table_root: str, checkpoint: str, available_now: bool = True
):
    """Run the price statistics stream, publishing the statistics table after each batch."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_snapshot(finish_price_stats(batch), table_root, batch_id)

    writer = price_stats_stream(price_stream, watch_products).writeStream.outputMode("complete").foreachBatch(publish)
    return start(writer, checkpoint, available_now)


def birthdays_stream(member_stream: DataFrame) -> DataFrame:
    month = F.month(epoch_days_to_date(F.col("birth_date"))).cast("int")
    return member_stream.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("cnt"))


def maintain_birthdays(member_stream: DataFrame, table_root: str, checkpoint: str, available_now: bool = True):
    """Run the birth-month count stream, publishing the counts after each batch."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_snapshot(batch, table_root, batch_id)

    writer = birthdays_stream(member_stream).writeStream.outputMode("complete").foreachBatch(publish)
    return start(writer, checkpoint, available_now)


def run_price_stats_streaming(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    root = new_work_dir(spark, "price_stats_stream")
    run_until_caught_up(maintain_price_stats(t.stream("price_reports"), t.watch_products, f"{root}/table", f"{root}/checkpoint"))
    return read_published(spark, f"{root}/table")


def run_birthdays_by_month_streaming(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    root = new_work_dir(spark, "birthdays_stream")
    run_until_caught_up(maintain_birthdays(t.stream("members"), f"{root}/table", f"{root}/checkpoint"))
    return read_published(spark, f"{root}/table")
