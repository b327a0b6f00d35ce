"""Every query with reference SQL returns exactly what DuckDB returns over the same tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tests.registry import with_sql

CASES = with_sql()


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_on_odd_tables(spark, odd, name, fn, sql):
    assert_same(fn(spark, odd), odd, sql)


SMALL = [c for c in CASES if c[0] in {
    "price_stats", "city_demography", "city_price_spread", "birthdays_by_month", "load_fct_rent",
    "load_sat_car_cost", "overlapping_rentals_per_car", "rental_rate_as_of_start", "audit_model", "vault_load_batch",
}]


@pytest.mark.parametrize("name,fn,sql", SMALL, ids=[c[0] for c in SMALL])
def test_matches_duckdb_on_smallest_scale(spark, tiny, name, fn, sql):
    assert_same(fn(spark, tiny), tiny, sql)
