"""Results do not depend on the session time zone, daylight-saving changes included."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tests.registry import with_sql

ZONE_SENSITIVE = {
    "load_fct_rent", "car_utilization_daily", "rental_cost_mismatch", "birthdays_by_month", "member_ages",
    "open_rentals_as_of", "customers_active_as_of", "load_dim_fine", "load_rent_bridges", "revenue_by_brand_month",
    "maintenance_downtime_by_car", "history_incremental_merge", "rental_current_upsert", "unpaid_fine_ageing",
    "hourly_rental_starts_windowed", "load_car_open_close_versions", "load_sat_car_cost", "rental_rate_as_of_start",
}
CASES = [c for c in with_sql() if c[0] in ZONE_SENSITIVE]


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_same_answer_in_a_daylight_saving_zone(new_york, odd, name, fn, sql):
    assert_same(fn(new_york, odd), odd, sql)
