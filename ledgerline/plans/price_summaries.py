"""Typical prices from stored summaries: new batches extend them, and no price is read twice.

Every product and city has a quantile sketch of its prices, kept in cents so that each answer is a price that was
reported. Sketches merge: a batch's sketches are merged into the stored ones, and a product's total comes from
merging those of its cities. A sketch holds a few thousand values at most, however many prices it stands for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import new_work_dir
from ledgerline.plans.regional import parsed_prices
from ledgerline.schemas import MONEY
from ledgerline.sources import versioned
from ledgerline.sources.tables import TableFolder

#: Size of a sketch. Ranks are off by a third of a per cent at most, with hardly a chance of more; up to this many prices they are exact.
SKETCH_SIZE = 1000


def summarise(price_reports: DataFrame) -> DataFrame:
    """``(product_id, city_id, n_prices, sketch)`` of the parsed prices of a batch; a NULL city is a group of its own."""
    prices = parsed_prices(price_reports).where("product_id is not null and price is not null")
    cents = (F.col("price") * 100).cast("long")
    return prices.groupBy("product_id", "city_id").agg(F.count("*").alias("n_prices"), F.kll_sketch_agg_bigint(cents, SKETCH_SIZE).alias("sketch"))


def merged(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(F.sum("n_prices").alias("n_prices"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))


def add_prices(spark: SparkSession, root: str, price_reports: DataFrame, batch_id: str) -> bool:
    """Extend the summaries under ``root`` by a batch of price reports; False if this batch is in them already.

    The stored table has a row per product and city, so its size doesn't depend on the number of prices.
    """
    stored, batches = (versioned.read_current(spark, root, name) for name in ("summaries", "batches"))
    if batches is not None and not batches.where(F.col("batch_id") == batch_id).isEmpty():
        return False
    new, mark = summarise(price_reports), spark.createDataFrame([(batch_id,)], "batch_id string")
    version = versioned.next_version(spark, root, batch_id)
    if stored is not None:
        new, mark = merged(stored.unionByName(new), "product_id", "city_id"), batches.unionByName(mark)
    versioned.write_states({"summaries": new, "batches": mark}, root, version)
    versioned.commit(spark, root, version)
    return True


def price_quantiles(summaries: DataFrame) -> DataFrame:
    """Number of prices, median and 90th percentile of each product in each city and, with ``is_total``, overall."""

    def quantile(q: float) -> Column:
        return (F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("decimal(20,0)") / 100).cast(MONEY)

    cities = summaries.withColumn("is_total", F.lit(False))
    totals = merged(summaries, "product_id").withColumns({"is_total": F.lit(True), "city_id": F.lit(None).cast("long")})
    return cities.unionByName(totals).select("product_id", "city_id", "is_total", "n_prices", quantile(0.5).alias("p50"), quantile(0.9).alias("p90"))


def run_city_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_dir(spark, "price_summaries")
    add_prices(spark, root, TableFolder(spark, folder).price_reports, "price_reports")
    return price_quantiles(versioned.read_current(spark, root, "summaries"))
