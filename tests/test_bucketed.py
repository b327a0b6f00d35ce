"""Star tables stored for joining: no exchange between them, and even buckets for busy customers."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from ledgerline.plans.warehouse import bucketed
from tests.oracle import assert_same


@pytest.fixture()
def stored(spark, scratch):
    # Made-up rentals: one customer has most of them, and some have no known customer.
    customer = F.when(F.col("id") % 10 < 6, "busy").when(F.col("id") % 10 < 9, F.concat(F.lit("c"), (F.col("id") % 7).cast("string")))
    fact = spark.range(2000).select(F.col("id").cast("string").alias("rent_id"), customer.alias("customer_id"), F.lit(2).alias("cost"))
    people = spark.createDataFrame([("busy", "A"), *((f"c{k}", "B") for k in range(7)), ("idle", None)], "customer_id string, residence string")
    return bucketed.store_for_joining(fact, people, f"joined_{uuid.uuid4().hex}", f"{scratch}/star", buckets=4, most_rentals=300)


def test_joining_stored_tables_needs_no_exchange(spark, stored):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = bucketed.revenue_by_residence(*stored)
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and plan.count("Exchange") == 1 and "hashpartitioning(residence" in plan
        assert {tuple(r) for r in report.collect()} == {("A", 1200, 2400), ("B", 600, 1200), (None, 200, 400)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_no_slice_holds_a_busy_customer_alone(stored):
    sizes = {tuple(r)[:2]: r["count"] for r in stored[0].groupBy("customer_id", "slice").count().collect()}
    assert len([k for k in sizes if k[0] == "busy"]) == 4 and max(sizes.values()) < 400
    assert len([k for k in sizes if k[0] is None]) == 4


def test_report_equals_reference_sql(spark, odd, tiny):
    for folder in (odd, tiny):
        assert_same(bucketed.run_star_tables_for_joining(spark, folder), folder, bucketed.STAR_TABLES_FOR_JOINING_SQL)
