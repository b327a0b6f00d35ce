"""City price levels: how they go with the people who live there, and prices that no one reported.

Both work on the mean price of each city and product, a table bounded by the city and product
references however many prices are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import materialize
from ledgerline.plans.profiling import CITY_PRICE_INDEX_SQL, city_price_index
from ledgerline.plans.regional import parsed_prices
from ledgerline.sources.tables import TableFolder

#: Day from which ages are counted, 2023-03-01, in days since 1970-01-01.
AGES_AS_OF = 19417

PRICE_DEMOGRAPHY_CORRELATION_SQL = f"""WITH level AS ({CITY_PRICE_INDEX_SQL}),
people AS (
    SELECT l.rs_city_id AS city_id, count(m.birth_date) AS user_cnt, avg((19417 - m.birth_date) / 365.25) AS mean_age,
           count(*) FILTER (WHERE m.gender = 1) AS men
    FROM members m JOIN city_links l ON l.ok_city_id = m.id_location GROUP BY l.rs_city_id
),
both_sides AS (SELECT price_index AS x, user_cnt, mean_age, men / user_cnt AS men_share FROM level JOIN people USING (city_id) WHERE user_cnt > 0),
long AS (
    SELECT x, 'user_cnt' AS measure, CAST(user_cnt AS DOUBLE) AS y FROM both_sides
    UNION ALL SELECT x, 'mean_age', mean_age FROM both_sides
    UNION ALL SELECT x, 'men_share', men_share FROM both_sides
)
SELECT m.measure, count(x) AS n_cities, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM (VALUES ('user_cnt'), ('mean_age'), ('men_share')) m(measure) LEFT JOIN long USING (measure) GROUP BY m.measure"""


def city_people(members: DataFrame, city_links: DataFrame) -> DataFrame:
    """Per statistics city: dated members, their mean age, and men per dated member.

    Members are counted per location before the crosswalk repeats them.
    """
    places = members.groupBy("id_location").agg(
        F.count("birth_date").alias("dated"), F.sum(AGES_AS_OF - F.col("birth_date")).alias("days"), F.count_if(F.col("gender") == 1).alias("men")
    )
    cities = places.join(city_links.select("ok_city_id", "rs_city_id"), F.col("id_location") == F.col("ok_city_id")).groupBy("rs_city_id").agg(
        *[F.sum(c).alias(c) for c in ("dated", "days", "men")]
    )
    return cities.where("dated > 0").select(
        F.col("rs_city_id").alias("city_id"), F.col("dated").cast("double").alias("user_cnt"),
        (F.col("days") / 365.25 / F.col("dated")).alias("mean_age"), (F.col("men") / F.col("dated")).alias("men_share"),
    )


def price_demography_correlation(price_reports: DataFrame, city_links: DataFrame, members: DataFrame) -> DataFrame:
    """Correlation of city price levels with the number, mean age and sex of members; NULL where a side is constant."""
    cities = city_price_index(price_reports).join(city_people(members, city_links), "city_id")
    varies = lambda c: F.min(c) < F.max(c)
    found = [
        F.struct(F.lit(m).alias("measure"), F.count(F.lit(1)).alias("n_cities"), F.when(varies("price_index") & varies(m), F.corr("price_index", m)).alias("correlation"))
        for m in ("user_cnt", "mean_age", "men_share")
    ]
    return cities.agg(F.array(*found).alias("found")).select(F.explode("found").alias("f")).select("f.*")


def missing_price_estimates(price_reports: DataFrame, watch_products: DataFrame, city_ref: DataFrame, product_ref: DataFrame, rounds: int = 3) -> DataFrame:
    """What watched products cost where no price is known: the product's level times the city's.

    Levels are geometric means, fitted in turns: a product's over the prices of its cities at their level, a
    city's over those of its products. A tenth of the (city, product) pairs is held out: it is never learned
    from, and always estimated, so that estimates can be compared with what was reported. A city without
    prices has the level 1, and a product without any has no estimate.
    """
    held_out = F.pmod(F.col("city_id") + F.col("product_id"), F.lit(10)) == 0
    means = materialize(
        parsed_prices(price_reports).where("price > 0 and city_id is not null and product_id is not null")
        .groupBy("city_id", "product_id").agg(F.log(F.avg(F.col("price").cast("double"))).alias("price"))
    )
    known = means.where(~held_out)
    cities = known.select("city_id").distinct().withColumn("city_level", F.lit(0.0))
    for _ in range(rounds):
        products = known.join(cities, "city_id").groupBy("product_id").agg(F.avg(F.col("price") - F.col("city_level")).alias("product_level"))
        cities = materialize(known.join(products, "product_id").groupBy("city_id").agg(F.avg(F.col("price") - F.col("product_level")).alias("city_level")))
    watched = watch_products.select("product_id").distinct().join(product_ref.select("product_id"), "product_id", "left_semi")
    # All pairs of two reference tables, neither of which grows with the reports.
    pairs = city_ref.select("city_id").crossJoin(watched).withColumn("held_out", held_out)
    wanted = pairs.where("held_out").unionByName(pairs.where("not held_out").join(known, ["city_id", "product_id"], "left_anti"))
    level = F.col("product_level") + F.coalesce("city_level", F.lit(0.0))
    return wanted.join(products, "product_id", "left").join(cities, "city_id", "left").select("city_id", "product_id", "held_out", F.exp(level).alias("est_price"))


def run_price_demography_correlation(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return price_demography_correlation(t.price_reports, t.city_links, t.members)


def run_missing_price_estimates(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return missing_price_estimates(t.price_reports, t.watch_products, t.city_ref, t.product_ref)
