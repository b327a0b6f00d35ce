"""The regional reports on a small hand-made dataset with known answers.

Six cities, four products (one not watched), ten members. The rows exercise the odd
semantics: a NULL birth month, rounding of 45.125 up, unparseable and empty prices, a city
that only equals the mean, a member with no birth date counted by gender only, a member at
an unmapped location, and a price tie between two products.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.plans import regional as r


@pytest.fixture(scope="module")
def golden(spark):
    city = spark.createDataFrame(
        [(1, "Alpha"), (2, "Beta"), (3, "Gamma"), (4, "Delta"), (5, "Omega"), (6, "Sigma")], schemas.CITY_REF
    )
    product = spark.createDataFrame([(10, "Bread"), (20, "Milk"), (30, "Tea"), (40, "Caviar")], schemas.PRODUCT_REF)
    watch = spark.createDataFrame([(10,), (20,), (30,)], schemas.WATCH_PRODUCTS)
    price = spark.createDataFrame(
        [
            (1, 10, "10,00"), (1, 20, "50,00"), (1, 30, "50,00"), (1, 40, "999,00"),
            (2, 10, "20,00"), (2, 20, "40,00"), (2, 30, ""),
            (3, 10, "15,00"), (3, 20, "30,00"),
            (4, 10, "n/a"), (4, 20, "60,50"),
            (5, 30, "80,00"), (6, 30, "80,00"),
        ],
        schemas.PRICE_REPORTS,
    )
    links = spark.createDataFrame([(101, 1), (102, 1), (201, 2), (301, 3), (401, 4), (601, 6)], schemas.CITY_LINKS)
    users = [
        (1, 0, 1, 101), (2, 3653, 2, 102), (3, None, 1, 101), (4, -3653, 2, 201), (5, -1, 2, 201),
        (6, 10957, 0, 401), (7, 5000, 1, 301), (8, 7305, 1, 601), (9, 7400, 2, 601), (10, 8000, 1, 999),
    ]
    members = spark.createDataFrame([(i, 0, b, g, 7, loc, 1) for i, b, g, loc in users], schemas.MEMBERS)
    return dict(city=city, product=product, watch=watch, price=price, links=links, members=members)


def rows(df):
    return sorted((tuple(x) for x in df.collect()), key=lambda t: tuple((v is None, v) for v in t))


def test_birthdays_by_month(golden):
    got = rows(r.birthdays_by_month(golden["members"]))
    assert got == rows_of([(1, 5), (4, 1), (9, 1), (11, 1), (12, 1), (None, 1)])


def rows_of(values):
    return sorted(values, key=lambda t: tuple((v is None, v) for v in t))


def test_price_stats(golden):
    got = rows(r.price_stats(golden["price"], golden["watch"]))
    assert got == [(10, 20.0, 15.0, 10.0), (20, 60.5, 45.13, 30.0), (30, 80.0, 70.0, 50.0)]


def test_above_average_cities(golden):
    got = sorted(x[0] for x in r.above_average_cities(golden["price"], golden["watch"]).collect())
    assert got == [1, 2, 4, 5, 6]


def demography(golden):
    g = golden
    return r.city_demography(g["price"], g["watch"], g["city"], g["links"], g["members"])


def test_city_demography(golden):
    got = rows(demography(golden))
    assert got == rows_of([
        ("Alpha", 2, 48, 2, 1, 1.0, 0.5),
        ("Beta", 2, 58, 0, 2, 0.0, 1.0),
        ("Delta", 1, 23, 0, 0, 0.0, 0.0),
        ("Sigma", 2, 33, 1, 1, 0.5, 0.5),
    ])


def test_extreme_cities(golden):
    got = sorted(x[0] for x in r.extreme_cities(demography(golden)).collect())
    assert got == ["Alpha", "Beta", "Delta"]


def test_city_price_spread(golden):
    g = golden
    names = r.extreme_cities(demography(g))
    summary = r.city_product_summary(r.watched_price_rows(g["price"], g["watch"]))
    got = rows(r.city_price_spread(names, g["city"], summary, g["product"]))
    assert got == [("Alpha", "Milk", "Bread", 40.0), ("Beta", "Milk", "Bread", 20.0), ("Delta", "Milk", "Milk", 0.0)]


def test_homonyms_merge_and_pull_every_id(spark, golden):
    g = dict(golden)
    # A second city named Alpha that is not above average still lends its prices to the spread.
    g["city"] = g["city"].unionByName(spark.createDataFrame([(7, "Alpha")], schemas.CITY_REF))
    g["price"] = g["price"].unionByName(spark.createDataFrame([(7, 30, "1,00")], schemas.PRICE_REPORTS))
    names = r.extreme_cities(demography(g))
    summary = r.city_product_summary(r.watched_price_rows(g["price"], g["watch"]))
    spread = {x[0]: x[1:] for x in r.city_price_spread(names, g["city"], summary, g["product"]).collect()}
    assert spread["Alpha"] == ("Milk", "Tea", 49.0)


def test_duplicate_watch_ids_do_not_change_results(spark, golden):
    doubled = golden["watch"].unionByName(golden["watch"]).unionByName(spark.createDataFrame([(None,)], schemas.WATCH_PRODUCTS))
    assert rows(r.price_stats(golden["price"], doubled)) == rows(r.price_stats(golden["price"], golden["watch"]))
    assert r.watched_price_rows(golden["price"], doubled).count() == r.watched_price_rows(golden["price"], golden["watch"]).count()


def test_price_equal_to_mean_is_not_above(spark):
    price = spark.createDataFrame([(1, 1, "10,10"), (2, 1, "10,10")], schemas.PRICE_REPORTS)
    watch = spark.createDataFrame([(1,)], schemas.WATCH_PRODUCTS)
    assert r.above_average_cities(price, watch).count() == 0


def test_city_whose_members_lack_birth_dates_has_null_age_and_shares(spark, golden):
    g = dict(golden)
    g["members"] = spark.createDataFrame([(1, 0, None, 1, 7, 401, 1)], schemas.MEMBERS)
    got = rows(demography(g))
    assert got == [("Delta", 0, None, 1, 0, None, None)]


def test_share_of_57_over_200_rounds_half_up(spark):
    from ledgerline.functions.numeric import half_up_ratio

    df = spark.createDataFrame([(57, 200), (1, 8), (0, 0)], "p long, n long")
    got = [x[0] for x in df.select(half_up_ratio(F.col("p"), F.col("n"))).collect()]
    assert got == [0.29, 0.13, None]
