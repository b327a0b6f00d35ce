"""Profiles and checks of the regional inputs: price breakdowns, member profiles, crosswalk
quality, and approximate summaries.

These answer the questions a data team asks before trusting the reports: how much of the
price feed parses, which cities are homonyms or case variants, where the crosswalk loses or
multiplies members, and how prices are distributed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import DEFAULT_AS_OF, age_years, epoch_days_to_date, truncated_age
from ledgerline.functions.numeric import half_up_mean
from ledgerline.functions.prices import price_format
from ledgerline.functions.text import fold_name
from ledgerline.operators.graph import connected_components
from ledgerline.operators.relational import arg_extremes, attach_group_extremes
from ledgerline.operators.sketches import approx_distinct, approx_quantiles, top_counts
from ledgerline.plans.regional import (
    PARSED_PRICES_SQL,
    city_product_summary,
    member_rows_of_cities,
    parsed_prices,
    product_means,
    watched_price_rows,
)
from ledgerline.sources.tables import TableFolder

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

CITY_PRODUCT_PRICE_STATS_SQL = f"""WITH {PARSED_PRICES_SQL}
SELECT city_id, product_id, count(*) AS n_reports, count(price) AS n_priced,
       min(price) AS min_price,
       CASE WHEN count(price) > 0 THEN
           CAST((2 * sum(CAST(price * 100 AS BIGINT)) + count(price)) // (2 * count(price)) AS DECIMAL(18,0)) / 100 END AS avg_price,
       max(price) AS max_price
FROM parsed WHERE city_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY city_id, product_id"""

CITY_PRICE_INDEX_SQL = f"""WITH {PARSED_PRICES_SQL},
ok AS (SELECT * FROM parsed WHERE city_id IS NOT NULL AND product_id IS NOT NULL AND price IS NOT NULL),
overall AS (SELECT product_id, avg(CAST(price AS DOUBLE)) AS m FROM ok GROUP BY product_id),
local AS (SELECT city_id, product_id, avg(CAST(price AS DOUBLE)) AS m FROM ok GROUP BY city_id, product_id)
SELECT l.city_id, count(*) AS n_products, avg(l.m / o.m) AS price_index
FROM local l JOIN overall o USING (product_id) WHERE o.m <> 0 GROUP BY l.city_id"""

CITY_CHEAPEST_DEAREST_ALL_SQL = f"""WITH {PARSED_PRICES_SQL},
rows AS (
    SELECT w.city_id, w.product_id, w.price FROM watched w
    WHERE w.city_id IS NOT NULL AND w.price IS NOT NULL
      AND w.product_id IN (SELECT product_id FROM product_ref)
),
ext AS (SELECT city_id, max(price) AS hi, min(price) AS lo FROM rows GROUP BY city_id),
ids AS (
    SELECT e.city_id, e.hi, e.lo,
           (SELECT min(product_id) FROM rows r WHERE r.city_id = e.city_id AND r.price = e.hi) AS dear,
           (SELECT min(product_id) FROM rows r WHERE r.city_id = e.city_id AND r.price = e.lo) AS cheap
    FROM ext e
)
SELECT i.city_id, i.dear AS dearest_product_id, pd.product_name AS dearest_product_name,
       i.cheap AS cheapest_product_id, pc.product_name AS cheapest_product_name,
       i.hi AS max_price, i.lo AS min_price, i.hi - i.lo AS price_difference
FROM ids i LEFT JOIN product_ref pd ON pd.product_id = i.dear LEFT JOIN product_ref pc ON pc.product_id = i.cheap"""

CITY_PRICE_RANGE_ROWS_SQL = f"""WITH {PARSED_PRICES_SQL},
rows AS (SELECT * FROM watched WHERE city_id IS NOT NULL AND price IS NOT NULL)
SELECT city_id, product_id, price,
       min(price) OVER (PARTITION BY city_id) AS city_min, max(price) OVER (PARTITION BY city_id) AS city_max
FROM rows"""

MEMBERS_BY_REGION_GENDER_SQL = """
SELECT id_region, gender, count(*) AS n_rows, count(DISTINCT id) AS n_members
FROM members GROUP BY id_region, gender"""

MEMBER_AGE_HISTOGRAM_SQL = """
SELECT CAST(((19417 - birth_date) * 4) // 1461 AS INTEGER) AS age, count(*) AS cnt
FROM members GROUP BY 1"""

MEMBER_AGES_SQL = """
SELECT id, DATE '1970-01-01' + CAST(birth_date AS INTEGER) AS birth_day,
       CAST(month(DATE '1970-01-01' + CAST(birth_date AS INTEGER)) AS INTEGER) AS birth_month,
       CAST(19417 - birth_date AS DOUBLE) / 365.25 AS age_years
FROM members"""

UNMAPPED_MEMBER_LOCATIONS_SQL = """
SELECT id_location, count(*) AS member_rows, count(DISTINCT id) AS members
FROM members
WHERE id_location IS NOT NULL
  AND id_location NOT IN (SELECT ok_city_id FROM city_links WHERE ok_city_id IS NOT NULL)
GROUP BY id_location"""

CROSSWALK_CONFLICTS_SQL = """
SELECT ok_city_id, count(DISTINCT rs_city_id) AS n_cities, list_sort(list(DISTINCT rs_city_id)) AS rs_city_ids
FROM city_links WHERE ok_city_id IS NOT NULL AND rs_city_id IS NOT NULL
GROUP BY ok_city_id HAVING count(DISTINCT rs_city_id) >= 2"""

CITY_NAME_VARIANTS_SQL = r"""
SELECT lower(regexp_replace(city_name, '^\s+|\s+$', '', 'g')) AS folded_name,
       count(DISTINCT city_name) AS n_variants, count(DISTINCT city_id) AS n_ids
FROM city_ref WHERE city_name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT city_name) >= 2"""

CITY_IDS_BY_NAME_SQL = """
SELECT city_name, city_id, count(*) OVER (PARTITION BY city_name) AS name_ids
FROM city_ref WHERE city_name IS NOT NULL"""

CITIES_WITHOUT_MEMBERS_SQL = """
SELECT c.city_id, c.city_name,
       EXISTS (SELECT 1 FROM city_links l WHERE l.rs_city_id = c.city_id AND l.ok_city_id IS NOT NULL) AS has_crosswalk
FROM city_ref c
WHERE NOT EXISTS (
    SELECT 1 FROM city_links l JOIN members m ON m.id_location = l.ok_city_id WHERE l.rs_city_id = c.city_id
)"""

PRICE_FORMAT_PROFILE_SQL = r"""
WITH t AS (SELECT price, regexp_replace(price, '^\s+|\s+$', '', 'g') AS s FROM price_reports)
SELECT CASE
         WHEN price IS NULL THEN 'null'
         WHEN s = '' THEN 'empty'
         WHEN regexp_full_match(price, '[0-9]+,[0-9]{1,2}') THEN 'comma'
         WHEN regexp_full_match(price, '[0-9]+\.[0-9]{1,2}') THEN 'point'
         WHEN regexp_full_match(price, '[0-9]+') THEN 'integer'
         WHEN regexp_full_match(s, '[0-9]+,[0-9]{1,2}|[0-9]+\.[0-9]{1,2}|[0-9]+') THEN 'padded'
         ELSE 'unparseable'
       END AS price_format,
       count(*) AS n_rows
FROM t GROUP BY 1"""

CROSSWALK_COMPONENTS_SQL = """WITH RECURSIVE pairs AS (
    SELECT DISTINCT ok_city_id, rs_city_id FROM city_links WHERE ok_city_id IS NOT NULL AND rs_city_id IS NOT NULL
),
linked AS (SELECT DISTINCT a.rs_city_id AS x, b.rs_city_id AS y FROM pairs a JOIN pairs b USING (ok_city_id)),
reach(x, y) AS (SELECT x, y FROM linked UNION SELECT r.x, l.y FROM reach r JOIN linked l ON r.y = l.x),
comp AS (SELECT x AS rs_city_id, min(y) AS component_id FROM reach GROUP BY x),
sizes AS (
    SELECT c.component_id, count(DISTINCT c.rs_city_id) AS n_cities, count(DISTINCT p.ok_city_id) AS n_locations
    FROM comp c JOIN pairs p USING (rs_city_id) GROUP BY c.component_id
)
SELECT c.rs_city_id, c.component_id, s.n_cities, s.n_locations FROM comp c JOIN sizes s USING (component_id)"""

MEMBERS_TO_PRICE_CITIES_SQL = """
SELECT m.id, m.id_location, l.rs_city_id, m.birth_date, m.gender
FROM members m JOIN city_links l ON m.id_location = l.ok_city_id"""

JOIN_FANOUT_COUNTS_SQL = f"""WITH {PARSED_PRICES_SQL},
above AS (SELECT w.* FROM watched w JOIN product_mean m USING (product_id) WHERE CAST(w.price * 100 AS BIGINT) > m.avg_cents),
cities AS (SELECT DISTINCT city_id FROM above),
named AS (SELECT c.city_id, r.city_name FROM cities c JOIN city_ref r USING (city_id)),
walk AS (SELECT n.city_name, l.ok_city_id FROM named n JOIN city_links l ON l.rs_city_id = n.city_id),
linked AS (SELECT w.city_name FROM walk w JOIN members m ON m.id_location = w.ok_city_id)
SELECT 'watched_price_rows' AS check_name, (SELECT count(*) FROM watched) AS row_count
UNION ALL SELECT 'above_mean_rows', (SELECT count(*) FROM above)
UNION ALL SELECT 'above_mean_cities', (SELECT count(*) FROM cities)
UNION ALL SELECT 'named_cities', (SELECT count(*) FROM named)
UNION ALL SELECT 'crosswalk_rows', (SELECT count(*) FROM walk)
UNION ALL SELECT 'member_rows', (SELECT count(*) FROM linked)"""

PRICE_INGEST_VALIDATE_SQL = r"""
WITH t AS (SELECT city_id, product_id, price AS raw_price,
                  replace(regexp_replace(price, '^\s+|\s+$', '', 'g'), ',', '.') AS s FROM price_reports),
p AS (SELECT city_id, product_id, raw_price,
             CASE WHEN regexp_full_match(s, '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN CAST(s AS DECIMAL(18,2)) END AS price
      FROM t)
SELECT city_id, product_id, raw_price, price,
       city_id IS NOT NULL AND product_id IS NOT NULL AND price IS NOT NULL AS is_valid
FROM p"""

MEMBER_INGEST_VALIDATE_SQL = """
SELECT m.id, m.create_date, m.birth_date, m.gender, m.id_country, m.id_location, m.id_region,
       DATE '1970-01-01' + CAST(m.birth_date AS INTEGER) AS birth_day,
       m.birth_date IS NOT NULL AS has_birth,
       coalesce(m.gender IN (1, 2), false) AS gender_known,
       coalesce(m.id_location IN (SELECT ok_city_id FROM city_links WHERE ok_city_id IS NOT NULL), false) AS mapped
FROM members m"""

# ---------------------------------------------------------------------------
# Price breakdowns


def city_product_price_stats(price_reports: DataFrame) -> DataFrame:
    """Report count, priced count, minimum, rounded mean and maximum per (city, product)."""
    rows = parsed_prices(price_reports).where(F.col("city_id").isNotNull() & F.col("product_id").isNotNull())
    agg = rows.groupBy("city_id", "product_id").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count("price").alias("n_priced"),
        F.min("price").alias("min_price"),
        F.sum("price").alias("_sum"),
        F.max("price").alias("max_price"),
    )
    return agg.select(
        "city_id",
        "product_id",
        "n_reports",
        "n_priced",
        "min_price",
        half_up_mean(F.col("_sum"), F.col("n_priced")).alias("avg_price"),
        "max_price",
    )


def city_price_index(price_reports: DataFrame) -> DataFrame:
    """Mean over a city's products of (city mean price / overall mean price).

    One aggregation to (city, product) sums; the overall per-product means are a second,
    much smaller aggregation of those sums, joined back by broadcast.
    """
    rows = parsed_prices(price_reports).where(
        F.col("city_id").isNotNull() & F.col("product_id").isNotNull() & F.col("price").isNotNull()
    )
    local = rows.groupBy("city_id", "product_id").agg(F.sum("price").alias("_s"), F.count(F.lit(1)).alias("_n"))
    overall = local.groupBy("product_id").agg(F.sum("_s").alias("_os"), F.sum("_n").alias("_on"))
    overall = overall.where(F.col("_os") != 0)
    ratio = (F.col("_s").cast("double") / F.col("_n")) / (F.col("_os").cast("double") / F.col("_on"))
    return (
        local.join(overall, "product_id", "inner")
        .groupBy("city_id")
        .agg(F.count(F.lit(1)).alias("n_products"), F.avg(ratio).alias("price_index"))
    )


def city_cheapest_dearest_all(price_reports: DataFrame, watch_products: DataFrame, product_ref: DataFrame) -> DataFrame:
    """For every city id, its dearest and cheapest watched product (smallest id on ties)."""
    summary = city_product_summary(watched_price_rows(price_reports, watch_products))
    rows = summary.where(F.col("city_id").isNotNull() & (F.col("n_priced") > 0)).join(
        product_ref.select("product_id"), "product_id", "left_semi"
    )
    ext = arg_extremes(rows, ["city_id"], "max_price", "product_id", label_nulls_last=False, low_value="min_price")
    names = product_ref.select("product_id", "product_name")
    dear = names.select(F.col("product_id").alias("max_label"), F.col("product_name").alias("dearest_product_name"))
    cheap = names.select(F.col("product_id").alias("min_label"), F.col("product_name").alias("cheapest_product_name"))
    return (
        ext.join(dear, "max_label", "left")
        .join(cheap, "min_label", "left")
        .select(
            "city_id",
            F.col("max_label").alias("dearest_product_id"),
            "dearest_product_name",
            F.col("min_label").alias("cheapest_product_id"),
            "cheapest_product_name",
            F.col("max_value").alias("max_price"),
            F.col("min_value").alias("min_price"),
            (F.col("max_value") - F.col("min_value")).cast("decimal(18,2)").alias("price_difference"),
        )
    )


def city_price_range_rows(price_reports: DataFrame, watch_products: DataFrame) -> DataFrame:
    """Every watched price row with its city's least and greatest watched price."""
    rows = watched_price_rows(price_reports, watch_products).where(
        F.col("city_id").isNotNull() & F.col("price").isNotNull()
    )
    return attach_group_extremes(rows, ["city_id"], "price", "city_min", "city_max").select(
        "city_id", "product_id", "price", "city_min", "city_max"
    )


def price_format_profile(price_reports: DataFrame) -> DataFrame:
    """Row counts of raw price texts by format class."""
    return price_reports.groupBy(price_format("price").alias("price_format")).agg(F.count(F.lit(1)).alias("n_rows"))


def approx_price_quantiles(price_reports: DataFrame, watch_products: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of each watched product's parsed price."""
    rows = watched_price_rows(price_reports, watch_products).where(F.col("product_id").isNotNull())
    q = approx_quantiles(rows, ["product_id"], "price", {"p50": 0.5, "p90": 0.9})
    return q.select(
        "product_id",
        F.col("n_values").alias("n_prices"),
        F.col("p50").cast("decimal(18,2)").alias("p50"),
        F.col("p90").cast("decimal(18,2)").alias("p90"),
    )


def approx_top_reported_products(price_reports: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with the most price reports and their report counts."""
    return top_counts(price_reports, "product_id", k, "approx_reports")


# ---------------------------------------------------------------------------
# Members


def members_by_region_gender(members: DataFrame) -> DataFrame:
    return members.groupBy("id_region", "gender").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("id").alias("n_members")
    )


def member_age_histogram(members: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    return members.groupBy(truncated_age(F.col("birth_date"), as_of).alias("age")).agg(F.count(F.lit(1)).alias("cnt"))


def member_ages(members: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    birth_day = epoch_days_to_date(F.col("birth_date"))
    return members.select(
        "id",
        birth_day.alias("birth_day"),
        F.month(birth_day).cast("int").alias("birth_month"),
        age_years(F.col("birth_date"), as_of).alias("age_years"),
    )


def members_to_price_cities(members: DataFrame, city_links: DataFrame) -> DataFrame:
    """Each member row once per crosswalk row matching its location (fan-out kept)."""
    return members.join(
        city_links.select("ok_city_id", "rs_city_id"), F.col("id_location") == F.col("ok_city_id"), "inner"
    ).select("id", "id_location", "rs_city_id", "birth_date", "gender")


def unmapped_member_locations(members: DataFrame, city_links: DataFrame) -> DataFrame:
    mapped = city_links.where(F.col("ok_city_id").isNotNull()).select(F.col("ok_city_id").alias("id_location"))
    return (
        members.where(F.col("id_location").isNotNull())
        .join(mapped, "id_location", "left_anti")
        .groupBy("id_location")
        .agg(F.count(F.lit(1)).alias("member_rows"), F.countDistinct("id").alias("members"))
    )


def approx_distinct_members_per_city(members: DataFrame, city_links: DataFrame) -> DataFrame:
    """Approximate distinct members reachable from each statistics city through the crosswalk."""
    links = city_links.where(F.col("rs_city_id").isNotNull()).select("ok_city_id", "rs_city_id").distinct()
    linked = members.select("id", "id_location").join(links, F.col("id_location") == F.col("ok_city_id"), "inner")
    return approx_distinct(linked, ["rs_city_id"], "id", "approx_members")


# ---------------------------------------------------------------------------
# Crosswalk and city reference quality


def crosswalk_conflicts(city_links: DataFrame) -> DataFrame:
    """Locations mapped to two or more cities, with the sorted city ids.

    The per-location list is bounded by the city reference, which does not grow with data.
    """
    pairs = city_links.where(F.col("ok_city_id").isNotNull() & F.col("rs_city_id").isNotNull()).select(
        "ok_city_id", "rs_city_id"
    ).distinct()
    return (
        pairs.groupBy("ok_city_id")
        .agg(F.count(F.lit(1)).alias("n_cities"), F.array_sort(F.collect_list("rs_city_id")).alias("rs_city_ids"))
        .where(F.col("n_cities") >= 2)
    )


def city_name_variants(city_ref: DataFrame) -> DataFrame:
    named = city_ref.where(F.col("city_name").isNotNull())
    return (
        named.groupBy(fold_name(F.col("city_name")).alias("folded_name"))
        .agg(F.countDistinct("city_name").alias("n_variants"), F.countDistinct("city_id").alias("n_ids"))
        .where(F.col("n_variants") >= 2)
    )


def city_ids_by_name(city_ref: DataFrame) -> DataFrame:
    named = city_ref.where(F.col("city_name").isNotNull()).select("city_name", "city_id")
    counts = named.groupBy("city_name").agg(F.count(F.lit(1)).alias("name_ids"))
    return named.join(counts, "city_name", "inner").select("city_name", "city_id", "name_ids")


def cities_without_members(city_ref: DataFrame, city_links: DataFrame, members: DataFrame) -> DataFrame:
    links = city_links.where(F.col("ok_city_id").isNotNull() & F.col("rs_city_id").isNotNull())
    locations = members.where(F.col("id_location").isNotNull()).select(F.col("id_location").alias("ok_city_id")).distinct()
    reached = links.join(locations, "ok_city_id", "left_semi").select(F.col("rs_city_id").alias("city_id")).distinct()
    crosswalked = links.select(F.col("rs_city_id").alias("city_id")).distinct().withColumn("has_crosswalk", F.lit(True))
    return (
        city_ref.select("city_id", "city_name")
        .join(reached, "city_id", "left_anti")
        .join(crosswalked, "city_id", "left")
        .select("city_id", "city_name", F.coalesce(F.col("has_crosswalk"), F.lit(False)).alias("has_crosswalk"))
    )


def crosswalk_components(city_links: DataFrame) -> DataFrame:
    """Cities and locations tied together by the many-to-many crosswalk, directly or not.

    Nodes are ``(kind, id)`` structs so that a city and a location with the same number stay
    apart; kind 0 (city) sorts first, so a component's least node is its least city.
    """
    pairs = city_links.where(F.col("ok_city_id").isNotNull() & F.col("rs_city_id").isNotNull()).select(
        "ok_city_id", "rs_city_id"
    ).distinct()
    city = F.struct(F.lit(0).alias("kind"), F.col("rs_city_id").alias("id"))
    location = F.struct(F.lit(1).alias("kind"), F.col("ok_city_id").alias("id"))
    comp = connected_components(pairs.select(city.alias("src"), location.alias("dst")))
    sized = comp.groupBy("component").agg(
        F.count_if(F.col("node.kind") == 0).alias("n_cities"),
        F.count_if(F.col("node.kind") == 1).alias("n_locations"),
    )
    return (
        comp.where(F.col("node.kind") == 0)
        .join(sized, "component", "inner")
        .select(
            F.col("node.id").alias("rs_city_id"),
            F.col("component.id").alias("component_id"),
            "n_cities",
            "n_locations",
        )
    )


def join_fanout_counts(
    price_reports: DataFrame, watch_products: DataFrame, city_ref: DataFrame, city_links: DataFrame, members: DataFrame
) -> DataFrame:
    """Row counts after each join of the demography stage, to show losses and fan-out."""
    watched = watched_price_rows(price_reports, watch_products)
    means = product_means(watched).select("product_id", F.col("avg_value").alias("avg_price"))
    judged = watched.join(means, "product_id", "inner")
    first = watched.agg(F.lit("watched_price_rows").alias("check_name"), F.count(F.lit(1)).alias("row_count"))
    above = judged.where(F.col("price") > F.col("avg_price")).agg(
        F.lit("above_mean_rows").alias("check_name"), F.count(F.lit(1)).alias("row_count")
    )
    cities = judged.where(F.col("price") > F.col("avg_price")).select("city_id").distinct()
    named = cities.join(city_ref.select("city_id", "city_name"), "city_id", "inner")
    walk = named.join(city_links.select(F.col("rs_city_id").alias("city_id"), "ok_city_id"), "city_id", "inner")
    linked = member_rows_of_cities(cities, city_ref, city_links, members)

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.lit(name).alias("check_name"), F.count(F.lit(1)).alias("row_count"))

    return (
        first.unionByName(above)
        .unionByName(count(cities, "above_mean_cities"))
        .unionByName(count(named, "named_cities"))
        .unionByName(count(walk, "crosswalk_rows"))
        .unionByName(count(linked, "member_rows"))
    )


# ---------------------------------------------------------------------------
# Entry points


def _t(spark: SparkSession, folder: str) -> TableFolder:
    return TableFolder(spark, folder)


def run_city_product_price_stats(spark, folder):
    return city_product_price_stats(_t(spark, folder).price_reports)


def run_city_price_index(spark, folder):
    return city_price_index(_t(spark, folder).price_reports)


def run_city_cheapest_dearest_all(spark, folder):
    t = _t(spark, folder)
    return city_cheapest_dearest_all(t.price_reports, t.watch_products, t.product_ref)


def run_city_price_range_rows(spark, folder):
    t = _t(spark, folder)
    return city_price_range_rows(t.price_reports, t.watch_products)


def run_price_format_profile(spark, folder):
    return price_format_profile(_t(spark, folder).price_reports)


def run_approx_price_quantiles(spark, folder):
    t = _t(spark, folder)
    return approx_price_quantiles(t.price_reports, t.watch_products)


def run_approx_top_reported_products(spark, folder):
    return approx_top_reported_products(_t(spark, folder).price_reports)


def run_members_by_region_gender(spark, folder):
    return members_by_region_gender(_t(spark, folder).members)


def run_member_age_histogram(spark, folder):
    return member_age_histogram(_t(spark, folder).members)


def run_member_ages(spark, folder):
    return member_ages(_t(spark, folder).members)


def run_members_to_price_cities(spark, folder):
    t = _t(spark, folder)
    return members_to_price_cities(t.members, t.city_links)


def run_unmapped_member_locations(spark, folder):
    t = _t(spark, folder)
    return unmapped_member_locations(t.members, t.city_links)


def run_approx_distinct_members_per_city(spark, folder):
    t = _t(spark, folder)
    return approx_distinct_members_per_city(t.members, t.city_links)


def run_crosswalk_conflicts(spark, folder):
    return crosswalk_conflicts(_t(spark, folder).city_links)


def run_city_name_variants(spark, folder):
    return city_name_variants(_t(spark, folder).city_ref)


def run_city_ids_by_name(spark, folder):
    return city_ids_by_name(_t(spark, folder).city_ref)


def run_cities_without_members(spark, folder):
    t = _t(spark, folder)
    return cities_without_members(t.city_ref, t.city_links, t.members)


def run_crosswalk_components(spark, folder):
    return crosswalk_components(_t(spark, folder).city_links)


def run_join_fanout_counts(spark, folder):
    t = _t(spark, folder)
    return join_fanout_counts(t.price_reports, t.watch_products, t.city_ref, t.city_links, t.members)
