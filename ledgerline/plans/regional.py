"""Regional price and demography reports.

The chain: parse raw price reports, keep watched products, compute each product's price
range and rounded mean (``price_stats``); find the cities where some watched price is strictly
above its product's rounded mean (``above_average_cities``); profile the members linked to
those cities through the location crosswalk (``city_demography``); pick the oldest, youngest,
most male and most female city names (``extreme_cities``); and name the dearest and
cheapest watched product of every city carrying such a name (``city_price_spread``).

Every function takes and returns DataFrames; the ``run_*`` functions read the raw tables
from a folder of Parquet files and are what the query registry exposes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import materialize
from ledgerline.functions.dates import (
    DEFAULT_AS_OF,
    days_lived,
    epoch_days_to_date,
    truncated_mean_age,
)
from ledgerline.functions.numeric import half_up_mean, half_up_ratio
from ledgerline.functions.prices import parse_price
from ledgerline.operators.relational import (
    agg_min_avg_max,
    arg_extremes,
    preview_rows,
    restrict_to,
    rows_at_extremes,
)
from ledgerline.sources.tables import TableFolder

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports; tables are registered as views by name.

PARSED_PRICES_SQL = r"""
parsed AS (
    SELECT city_id, product_id, price AS raw_price,
           CASE WHEN regexp_full_match(t, '[0-9]+(\.[0-9]{1,2})?') THEN CAST(t AS DECIMAL(18,2)) END AS price
    FROM (SELECT city_id, product_id, price,
                 replace(regexp_replace(price, '^\s+|\s+$', '', 'g'), ',', '.') AS t
          FROM price_reports)
),
watched AS (
    SELECT city_id, product_id, price FROM parsed
    WHERE product_id IN (SELECT product_id FROM watch_products WHERE product_id IS NOT NULL)
),
product_mean AS (
    SELECT product_id,
           CASE WHEN count(price) > 0
                THEN (2 * sum(CAST(price * 100 AS BIGINT)) + count(price)) // (2 * count(price)) END AS avg_cents
    FROM watched GROUP BY product_id
)"""

WATCHED_PRICE_ROWS_SQL = f"WITH {PARSED_PRICES_SQL} SELECT city_id, product_id, price FROM watched"

PRICE_STATS_SQL = f"""WITH {PARSED_PRICES_SQL}
SELECT w.product_id,
       CAST(max(w.price) AS DOUBLE) AS max_price,
       CAST(any_value(m.avg_cents) AS DOUBLE) / 100 AS avg_price,
       CAST(min(w.price) AS DOUBLE) AS min_price
FROM watched w JOIN product_mean m USING (product_id)
GROUP BY w.product_id"""

PRICES_ABOVE_PRODUCT_MEAN_SQL = f"""WITH {PARSED_PRICES_SQL}
SELECT w.city_id, w.product_id, w.price,
       CAST(m.avg_cents AS DECIMAL(18,0)) / 100 AS avg_price,
       CAST(w.price * 100 AS BIGINT) > m.avg_cents AS above
FROM watched w JOIN product_mean m USING (product_id)
WHERE m.avg_cents IS NOT NULL"""

ABOVE_AVERAGE_CITIES_SQL = f"""WITH {PARSED_PRICES_SQL}
SELECT DISTINCT w.city_id
FROM watched w JOIN product_mean m USING (product_id)
WHERE CAST(w.price * 100 AS BIGINT) > m.avg_cents"""

CITY_DEMOGRAPHY_SQL = f"""WITH {PARSED_PRICES_SQL},
cities AS (
    SELECT DISTINCT w.city_id FROM watched w JOIN product_mean m USING (product_id)
    WHERE CAST(w.price * 100 AS BIGINT) > m.avg_cents
),
paths AS (
    SELECT r.city_name, l.ok_city_id
    FROM cities c JOIN city_ref r USING (city_id) JOIN city_links l ON l.rs_city_id = c.city_id
),
linked AS (
    SELECT p.city_name, m.birth_date, m.gender FROM members m JOIN paths p ON m.id_location = p.ok_city_id
),
demo AS (
    SELECT city_name,
           count(birth_date) AS user_cnt,
           sum(19417 - birth_date) AS days,
           count(*) FILTER (WHERE gender = 1) AS men_cnt,
           count(*) FILTER (WHERE gender = 2) AS women_cnt
    FROM linked GROUP BY city_name
)
SELECT city_name, user_cnt,
       CASE WHEN user_cnt > 0 THEN CAST((4 * days) // (1461 * user_cnt) AS INTEGER) END AS age_avg,
       men_cnt, women_cnt,
       CASE WHEN user_cnt > 0 THEN CAST((200 * men_cnt + user_cnt) // (2 * user_cnt) AS DOUBLE) / 100 END AS men_share,
       CASE WHEN user_cnt > 0 THEN CAST((200 * women_cnt + user_cnt) // (2 * user_cnt) AS DOUBLE) / 100 END AS women_share
FROM demo"""

DEMOGRAPHY_EXTREMES_SQL = f"""WITH d AS ({CITY_DEMOGRAPHY_SQL})
SELECT max(age_avg) AS max_age, min(age_avg) AS min_age,
       max(men_share) AS max_men_share, max(women_share) AS max_women_share FROM d"""

EXTREME_CITIES_SQL = f"""WITH d AS ({CITY_DEMOGRAPHY_SQL}),
x AS (SELECT max(age_avg) AS hi, min(age_avg) AS lo, max(men_share) AS ms, max(women_share) AS ws FROM d)
SELECT DISTINCT d.city_name FROM d, x
WHERE d.age_avg = x.hi OR d.age_avg = x.lo OR d.men_share = x.ms OR d.women_share = x.ws"""

CITY_PRICE_SPREAD_SQL = f"""WITH e AS ({EXTREME_CITIES_SQL}),
w AS ({WATCHED_PRICE_ROWS_SQL}),
ids AS (SELECT r.city_name, r.city_id FROM city_ref r JOIN e USING (city_name)),
pooled AS (
    SELECT ids.city_name, w.price, p.product_name
    FROM w JOIN ids USING (city_id) JOIN product_ref p USING (product_id)
    WHERE w.price IS NOT NULL
),
ext AS (SELECT city_name, max(price) AS hi, min(price) AS lo FROM pooled GROUP BY city_name),
named AS (
    SELECT x.city_name, x.hi, x.lo,
           (SELECT min(q.product_name) FROM pooled q WHERE q.city_name = x.city_name AND q.price = x.hi) AS dear,
           (SELECT min(q.product_name) FROM pooled q WHERE q.city_name = x.city_name AND q.price = x.lo) AS cheap
    FROM ext x
)
SELECT city_name, dear AS most_expensive_product_name, cheap AS cheapest_product_name,
       CAST(hi - lo AS DOUBLE) AS price_difference
FROM named WHERE dear IS NOT NULL OR cheap IS NOT NULL"""

BIRTHDAYS_BY_MONTH_SQL = """
SELECT CAST(month(DATE '1970-01-01' + CAST(birth_date AS INTEGER)) AS INTEGER) AS month, count(*) AS cnt
FROM members GROUP BY 1"""

TOP_CITIES_BY_MEMBERS_SQL = f"""WITH d AS ({CITY_DEMOGRAPHY_SQL})
SELECT CAST(row_number() OVER (ORDER BY user_cnt DESC, city_name ASC NULLS LAST) AS INTEGER) AS pos,
       city_name, user_cnt, age_avg, men_share, women_share
FROM d ORDER BY user_cnt DESC, city_name ASC NULLS LAST LIMIT 20"""

# ---------------------------------------------------------------------------
# Building blocks


def parsed_prices(price_reports: DataFrame, signed: bool = False) -> DataFrame:
    """``(city_id, product_id, price)`` with the raw text parsed to ``decimal(18,2)``."""
    return price_reports.select("city_id", "product_id", parse_price("price", signed).alias("price"))


def watched_price_rows(price_reports: DataFrame, watch_products: DataFrame, signed: bool = False) -> DataFrame:
    """Parsed price rows of watched products; a product listed twice does not duplicate rows."""
    return restrict_to(parsed_prices(price_reports, signed), watch_products, "product_id")


def city_product_summary(watched: DataFrame) -> DataFrame:
    """Per ``(city_id, product_id)``: least and greatest price, exact price sum, priced and total rows.

    The one aggregation over the price table that the reports need. It combines map-side,
    so a city holding a large share of the rows is reduced in every task, and its size is
    bounded by the city and product references, which do not grow with the feed.
    """
    return watched.groupBy("city_id", "product_id").agg(
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum("price").alias("sum_price"),
        F.count("price").alias("n_priced"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def product_means(watched: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """``(product_id, max_value, avg_value, min_value)`` in decimals, mean rounded half up.

    Comes from the (city, product) summary where there is one, else from the rows in one aggregation.
    """
    if summary is None:
        return agg_min_avg_max(watched.where(F.col("product_id").isNotNull()), ["product_id"], "price")
    agg = summary.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.max("max_price").alias("max_value"),
        F.sum("sum_price").alias("_sum"),
        F.sum("n_priced").alias("_n"),
        F.min("min_price").alias("min_value"),
    )
    return agg.select("product_id", "max_value", half_up_mean(F.col("_sum"), F.col("_n")).alias("avg_value"), "min_value")


def price_stats(price_reports: DataFrame, watch_products: DataFrame, signed: bool = False) -> DataFrame:
    """Maximum, rounded mean and minimum parsed price of each watched product with reports.

    A product whose prices are all unparseable gets a row of NULLs. Values are exact two-place
    decimals, delivered as doubles. With ``signed``, prices may carry a sign.
    """
    stats = product_means(watched_price_rows(price_reports, watch_products, signed))
    return stats.select(
        "product_id",
        F.col("max_value").cast("double").alias("max_price"),
        F.col("avg_value").cast("double").alias("avg_price"),
        F.col("min_value").cast("double").alias("min_price"),
    )


def prices_above_product_mean(price_reports: DataFrame, watch_products: DataFrame) -> DataFrame:
    """Every watched price row beside its product's rounded mean, flagged when strictly above."""
    watched = watched_price_rows(price_reports, watch_products)
    means = product_means(watched).where(F.col("avg_value").isNotNull()).select(
        "product_id", F.col("avg_value").alias("avg_price")
    )
    return watched.join(means, "product_id", "inner").select(
        "city_id", "product_id", "price", "avg_price", (F.col("price") > F.col("avg_price")).alias("above")
    )


def above_average_cities_from(summary: DataFrame, means: DataFrame) -> DataFrame:
    """Distinct ``city_id`` with a watched price strictly above its product's rounded mean.

    Works on the (city, product) summary: a city has a price above the mean exactly when its
    greatest price for that product is. ``means`` holds ``(product_id, avg_price)``. Equal is
    not above; NULL prices never qualify; a NULL city id is kept.
    """
    joined = summary.join(means.select("product_id", "avg_price"), "product_id", "inner")
    return joined.where(F.col("max_price") > F.col("avg_price")).select("city_id").distinct()


def above_average_cities(price_reports: DataFrame, watch_products: DataFrame) -> DataFrame:
    summary = materialize(city_product_summary(watched_price_rows(price_reports, watch_products)))
    means = product_means(None, summary).select("product_id", F.col("avg_value").alias("avg_price"))
    return above_average_cities_from(summary, means)


def member_rows_of_cities(city_ids: DataFrame, city_ref: DataFrame, city_links: DataFrame, members: DataFrame) -> DataFrame:
    """Members reached from each named city through every crosswalk row (one row per path).

    The city side (cities x crosswalk rows) does not grow with the member table; it is
    joined to members as the build side of a broadcast hash join when it fits.
    """
    named = city_ids.join(city_ref.select("city_id", "city_name"), "city_id", "inner")
    paths = named.join(
        city_links.select(F.col("rs_city_id").alias("city_id"), "ok_city_id"), "city_id", "inner"
    ).select("city_name", "ok_city_id")
    return members.select("id_location", "birth_date", "gender").join(
        paths, F.col("id_location") == F.col("ok_city_id"), "inner"
    )


def demography(rows: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Member count, truncated mean age and gender split per ``city_name``.

    ``user_cnt`` counts rows with a birth date while the gender counts include every row, so
    shares can exceed 1; shares are NULL when ``user_cnt`` is 0.
    """
    agg = rows.groupBy("city_name").agg(
        F.count("birth_date").alias("user_cnt"),
        F.sum(days_lived(F.col("birth_date"), as_of)).alias("_days"),
        F.count_if(F.col("gender") == 1).alias("men_cnt"),
        F.count_if(F.col("gender") == 2).alias("women_cnt"),
    )
    return agg.select(
        "city_name",
        "user_cnt",
        truncated_mean_age(F.col("_days"), F.col("user_cnt")).alias("age_avg"),
        "men_cnt",
        "women_cnt",
        half_up_ratio(F.col("men_cnt"), F.col("user_cnt")).alias("men_share"),
        half_up_ratio(F.col("women_cnt"), F.col("user_cnt")).alias("women_share"),
    )


def city_demography(
    price_reports: DataFrame,
    watch_products: DataFrame,
    city_ref: DataFrame,
    city_links: DataFrame,
    members: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
) -> DataFrame:
    cities = above_average_cities(price_reports, watch_products)
    return demography(member_rows_of_cities(cities, city_ref, city_links, members), as_of)


EXTREME_TESTS = (("age_avg", "max"), ("age_avg", "min"), ("men_share", "max"), ("women_share", "max"))


def demography_extremes(demo: DataFrame) -> DataFrame:
    """One row: greatest and least mean age, greatest men's and women's share."""
    return demo.agg(
        F.max("age_avg").alias("max_age"),
        F.min("age_avg").alias("min_age"),
        F.max("men_share").alias("max_men_share"),
        F.max("women_share").alias("max_women_share"),
    )


def extreme_cities(demo: DataFrame) -> DataFrame:
    """City names holding an extreme of the demography result, each once, all ties kept.

    The demography (one row per city name) is read twice, for the extremes and for the
    match, so it is materialized once rather than recomputed from the member table.
    """
    return rows_at_extremes(materialize(demo), EXTREME_TESTS, "city_name")


def city_price_spread(
    extreme_names: DataFrame,
    city_ref: DataFrame,
    summary: DataFrame,
    product_ref: DataFrame,
) -> DataFrame:
    """Dearest and cheapest watched product per extreme city name and their price gap.

    Every city id carrying the name by exact text contributes, even ids that were not above
    average. Ties at an extreme go to the smallest non-NULL product name; a name whose two
    product names would both be NULL is left out. Works on the (city, product) summary,
    whose group extremes are the row extremes.
    """
    ids = city_ref.select("city_id", "city_name").join(extreme_names.select("city_name"), "city_name", "inner")
    rows = (
        summary.where(F.col("n_priced") > 0)
        .join(ids, "city_id", "inner")
        .join(product_ref.select("product_id", "product_name"), "product_id", "inner")
    )
    ext = arg_extremes(rows, ["city_name"], "max_price", "product_name", low_value="min_price")
    return ext.where(F.col("max_label").isNotNull() | F.col("min_label").isNotNull()).select(
        "city_name",
        F.col("max_label").alias("most_expensive_product_name"),
        F.col("min_label").alias("cheapest_product_name"),
        (F.col("max_value") - F.col("min_value")).cast("double").alias("price_difference"),
    )


def birthdays_by_month(members: DataFrame) -> DataFrame:
    """Member rows per calendar month of birth; NULL birth dates form one NULL-month row."""
    month = F.month(epoch_days_to_date(F.col("birth_date"))).cast("int")
    return members.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("cnt"))


def report_order() -> list:
    """Order of the demography report: most members first, then by name, NULL name last."""
    return [F.col("user_cnt").desc(), F.col("city_name").asc_nulls_last()]


def top_cities_by_members(demo: DataFrame, n: int = 20) -> DataFrame:
    top = preview_rows(demo, report_order(), n)
    return top.select("pos", "city_name", "user_cnt", "age_avg", "men_share", "women_share")


# ---------------------------------------------------------------------------
# Query entry points over a folder of raw tables


def _demo(t: TableFolder, as_of=DEFAULT_AS_OF) -> DataFrame:
    return city_demography(t.price_reports, t.watch_products, t.city_ref, t.city_links, t.members, as_of)


def run_watched_price_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return watched_price_rows(t.price_reports, t.watch_products)


def run_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return price_stats(t.price_reports, t.watch_products)


def run_prices_above_product_mean(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return prices_above_product_mean(t.price_reports, t.watch_products)


def run_above_average_cities(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return above_average_cities(t.price_reports, t.watch_products)


def run_city_demography(spark: SparkSession, folder: str) -> DataFrame:
    return _demo(TableFolder(spark, folder))


def run_demography_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return demography_extremes(_demo(TableFolder(spark, folder)))


def run_extreme_cities(spark: SparkSession, folder: str) -> DataFrame:
    return extreme_cities(_demo(TableFolder(spark, folder)))


def run_city_price_spread(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    summary = materialize(city_product_summary(watched_price_rows(t.price_reports, t.watch_products)))
    means = product_means(None, summary).select("product_id", F.col("avg_value").alias("avg_price"))
    cities = above_average_cities_from(summary, means)
    demo = demography(member_rows_of_cities(cities, t.city_ref, t.city_links, t.members))
    return city_price_spread(extreme_cities(demo), t.city_ref, summary, t.product_ref)


def run_birthdays_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return birthdays_by_month(TableFolder(spark, folder).members)


def run_top_cities_by_members(spark: SparkSession, folder: str) -> DataFrame:
    return top_cities_by_members(_demo(TableFolder(spark, folder)))
