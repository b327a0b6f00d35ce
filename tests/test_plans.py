"""Physical plans: no Python UDFs, no cartesian products, filters and columns reach the scan."""

from __future__ import annotations

import pytest

from ledgerline.plans import profiling, regional
from ledgerline.plans.warehouse import analytics, vault
from tests.registry import lazy_plans

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,fn", lazy_plans(), ids=[n for n, _ in lazy_plans()])
def test_no_python_or_cartesian_operators(spark, odd, name, fn):
    text = plan_text(fn(spark, odd))
    assert not [op for op in FORBIDDEN if op in text]


def test_price_scan_reads_only_needed_columns_with_pushed_filters(spark, odd):
    text = plan_text(profiling.run_city_product_price_stats(spark, odd))
    assert "ReadSchema: struct<city_id:bigint,product_id:bigint,price:string>" in text
    assert "PushedFilters: [IsNotNull(city_id), IsNotNull(product_id)]" in text
    members = plan_text(regional.run_birthdays_by_month(spark, odd))
    assert "ReadSchema: struct<birth_date:bigint>" in members


def test_overlaps_and_price_statistics_shuffle_little(spark, odd):
    shuffles = lambda df: plan_text(df).count("Exchange hashpartitioning")
    assert shuffles(regional.run_price_stats(spark, odd)) == 1
    assert shuffles(analytics.run_overlapping_rentals_per_car(spark, odd)) <= 7


def test_satellites_exchange_their_feed_once(spark, odd):
    for load in (vault.run_load_sat_rent_info, vault.run_load_sat_customer_info, vault.run_load_sat_car_cost):
        text = plan_text(load(spark, odd))
        assert text.count("Exchange") == 1 and text.count("FileScan") == 1
