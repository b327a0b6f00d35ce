"""Approximate queries stay within their stated bounds of the exact answers (computed in DuckDB)."""

from __future__ import annotations

import math

import pytest

from ledgerline.plans import price_levels, profiling
from ledgerline.plans.regional import PARSED_PRICES_SQL
from ledgerline.plans.warehouse import analytics
from tests.oracle import duck


@pytest.fixture(params=["odd", "sf0.01"])
def folder(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


def test_distinct_customers_per_car(spark, folder):
    exact = dict(duck(folder).execute("SELECT car_code, count(DISTINCT customer_no) FROM rent_feed GROUP BY car_code").fetchall())
    got = {r[0]: r[1] for r in analytics.run_approx_distinct_customers_per_car(spark, folder).collect()}
    assert set(got) == set(exact)
    for car, n in exact.items():
        assert got[car] == n if n < 100 else abs(got[car] - n) <= 0.05 * n


def test_distinct_members_per_city(spark, folder):
    exact = dict(duck(folder).execute(
        """SELECT l.rs_city_id, count(DISTINCT m.id) FROM members m JOIN city_links l ON m.id_location = l.ok_city_id
           WHERE l.rs_city_id IS NOT NULL GROUP BY 1"""
    ).fetchall())
    got = {r[0]: r[1] for r in profiling.run_approx_distinct_members_per_city(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[c] - n) <= 0.05 * n for c, n in exact.items())


def test_price_quantiles_rank_tolerance(spark, folder):
    rows = duck(folder).execute(f"WITH {PARSED_PRICES_SQL} SELECT product_id, price FROM watched WHERE price IS NOT NULL").fetchall()
    prices = {}
    for product, price in rows:
        prices.setdefault(product, []).append(price)
    got = {r["product_id"]: r for r in profiling.run_approx_price_quantiles(spark, folder).collect()}
    assert set(got) == {p for p in prices if p is not None}
    for product, values in prices.items():
        if product is None:
            continue
        values.sort()
        n = len(values)
        assert got[product]["n_prices"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[product][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_top_reported_products(spark, folder):
    con = duck(folder)
    counts = dict(con.execute("SELECT product_id, count(*) FROM price_reports WHERE product_id IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r[0]: r[1] for r in profiling.run_approx_top_reported_products(spark, folder).collect()}
    assert len(got) == min(20, len(counts))
    ranked = sorted(counts.values(), reverse=True)
    twentieth = ranked[min(20, len(ranked)) - 1]
    smallest_returned = min(counts[p] for p in got)
    for product, approx in got.items():
        assert abs(approx - counts[product]) <= 0.001 * n
        assert counts[product] >= twentieth - 0.002 * n
    assert all(c <= smallest_returned + 0.002 * n for p, c in counts.items() if p not in got)


def test_missing_price_estimates(spark, folder):
    db = duck(folder)
    usable = f"""WITH {PARSED_PRICES_SQL}
        SELECT city_id, product_id, avg(CAST(price AS DOUBLE)) FROM parsed
        WHERE price > 0 AND city_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2"""
    priced = {(c, p): m for c, p, m in db.execute(usable).fetchall()}
    pairs = db.execute("""SELECT city_id, product_id FROM city_ref, (SELECT DISTINCT product_id FROM watch_products)
        WHERE product_id IN (SELECT product_id FROM product_ref)""").fetchall()
    rows = price_levels.run_missing_price_estimates(spark, folder).collect()
    got = {(r["city_id"], r["product_id"]): r for r in rows}
    held = lambda pair: sum(pair) % 10 == 0
    assert len(rows) == len(got) and set(got) == {x for x in pairs if held(x) or x not in priced}
    learned = {p for c, p in priced if not held((c, p))}
    assert all(r["held_out"] == held(x) and (r["est_price"] is not None and r["est_price"] > 0) == (x[1] in learned) for x, r in got.items())
    missed = sorted(abs(got[x]["est_price"] - priced[x]) / priced[x] for x in got if held(x) and x in priced and x[1] in learned)
    assert missed and missed[len(missed) // 2] <= 0.05
