"""Results do not depend on ANSI mode or on the number of shuffle partitions."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tests.registry import with_sql

PICK = {"price_stats", "city_demography", "city_price_spread", "member_age_histogram", "load_sat_rent_info",
        "overlapping_rentals_per_car", "car_utilization_daily", "audit_model"}
CASES = [c for c in with_sql() if c[0] in PICK]
SETTINGS = [("spark.sql.ansi.enabled", "false"), ("spark.sql.shuffle.partitions", "1"), ("spark.sql.shuffle.partitions", "37")]


@pytest.mark.parametrize("key,value", SETTINGS, ids=[f"{k.split('.')[-1]}={v}" for k, v in SETTINGS])
def test_same_answer_under_other_settings(spark, odd, key, value):
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        for name, fn, sql in CASES:
            assert_same(fn(spark, odd), odd, sql)
    finally:
        spark.conf.set(key, before)
