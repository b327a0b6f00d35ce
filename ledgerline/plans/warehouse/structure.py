"""Structure found in the car-rental feeds, as a check of what the warehouse takes for keys."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.dependencies import keys_and_dependencies
from ledgerline.plans.warehouse.star import FEEDS
from ledgerline.sources.tables import TableFolder

FINDINGS = "table_name string, finding string, columns string, determines string"


def feed_keys_and_dependencies(spark: SparkSession, feeds: dict[str, DataFrame]) -> DataFrame:
    """Smallest keys of each feed and columns that determine others; when and from where a row came doesn't count."""
    with ThreadPoolExecutor(max_workers=3) as pool:
        found = pool.map(lambda feed: keys_and_dependencies(feed.drop("load_dttm", "source_id")), feeds.values())
        rows = [(name, *finding) for name, findings in zip(feeds, found, strict=True) for finding in findings]
    return spark.createDataFrame(rows, FINDINGS)


def run_feed_keys_and_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return feed_keys_and_dependencies(spark, {n: t.read(n) for n in FEEDS})
