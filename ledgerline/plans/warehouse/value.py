"""What cars and customers bring in: revenue per rented hour, and the value of each customer so far."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import ntz_literal
from ledgerline.functions.numeric import micros_between
from ledgerline.functions.text import strip_ws
from ledgerline.plans.warehouse.analytics import (
    CAR_UTILIZATION_DAILY_SQL,
    REVENUE_BY_BRAND_MONTH_SQL,
    car_utilization_daily,
    revenue_by_brand_month,
)
from ledgerline.plans.warehouse.feeds import latest_cars, latest_fines, latest_rentals
from ledgerline.plans.warehouse.incremental import HISTORY_INCREMENTAL_MERGE_SQL, RENTAL_CURRENT_UPSERT_SQL
from ledgerline.plans.warehouse.vault import sat_customer_isactive
from ledgerline.sources.tables import TableFolder
from ledgerline.streaming.upserts import FINE_FEED_STREAMING_UPSERT_SQL

DEFAULT_UNTIL = dt.datetime(2026, 7, 1)

REVENUE_PER_RENTED_HOUR_BY_BRAND_SQL = rf"""WITH revenue AS ({REVENUE_BY_BRAND_MONTH_SQL}), used AS ({CAR_UTILIZATION_DAILY_SQL}),
brands AS (
    SELECT car_code, lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS brand_key FROM car_feed
    QUALIFY row_number() OVER (PARTITION BY car_code ORDER BY changed_at DESC, load_dttm DESC, source_id DESC,
        car_model DESC, brand DESC, release_year DESC, model_year DESC, cost_per_hour DESC) = 1
),
both_reports AS (
    SELECT brand_key, month, revenue, 0.0 AS hours FROM revenue
    UNION ALL
    SELECT brand_key, CAST(date_trunc('month', day) AS DATE), NULL, rented_hours FROM used LEFT JOIN brands USING (car_code)
)
SELECT brand_key, month, sum(revenue) AS revenue, sum(hours) AS rented_hours,
       CASE WHEN sum(hours) > 0 THEN CAST(sum(revenue) AS DOUBLE) / sum(hours) END AS revenue_per_hour
FROM both_reports GROUP BY 1, 2"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""WITH history AS ({HISTORY_INCREMENTAL_MERGE_SQL}),
periods AS (
    SELECT customer_no, valid_from_dttm AS b, least(coalesce(valid_to_dttm, TIMESTAMP '2026-07-01'), TIMESTAMP '2026-07-01') AS e
    FROM history WHERE isactive AND valid_from_dttm < TIMESTAMP '2026-07-01'
),
rentals AS ({RENTAL_CURRENT_UPSERT_SQL}), fines AS ({FINE_FEED_STREAMING_UPSERT_SQL}),
events AS (
    SELECT customer_no, rent_start_dttm AS t, rent_cost AS spend, 0 AS unpaid FROM rentals
    UNION ALL SELECT customer_no, fixed_dttm, 0, cost FROM fines WHERE NOT is_paid
),
sums AS (
    SELECT customer_no, sum(spend) AS spend, sum(unpaid) AS unpaid FROM events JOIN periods USING (customer_no)
    WHERE b <= t AND t < e GROUP BY 1
),
days AS (SELECT customer_no, sum(epoch_us(e) - epoch_us(b)) / 86400000000.0 AS active_days FROM periods GROUP BY 1)
SELECT customer_no, coalesce(active_days, 0) AS active_days, coalesce(spend, 0) AS spend, coalesce(unpaid, 0) AS unpaid_fines,
       coalesce(spend, 0) - coalesce(unpaid, 0) AS lifetime_value
FROM (SELECT DISTINCT customer_no FROM renter_feed) LEFT JOIN days USING (customer_no) LEFT JOIN sums USING (customer_no)"""


def revenue_per_rented_hour_by_brand(rent_feed: DataFrame, car_feed: DataFrame) -> DataFrame:
    """Revenue and rented hours of each brand and month, and their ratio.

    Revenue counts in the month a rental starts, hours in every month it touches.
    """
    brands = latest_cars(car_feed).select("car_code", F.lower(strip_ws(F.col("brand"))).alias("brand_key"))
    hours = car_utilization_daily(rent_feed).join(brands, "car_code", "left").select(
        "brand_key", F.trunc("day", "month").alias("month"), F.lit(None).cast("decimal(18,2)").alias("revenue"), "rented_hours"
    )
    revenue = revenue_by_brand_month(rent_feed, car_feed).select("brand_key", "month", "revenue", F.lit(0.0).alias("rented_hours"))
    sums = revenue.unionByName(hours).groupBy("brand_key", "month").agg(
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"), F.sum("rented_hours").alias("rented_hours")
    )
    ratio = F.when(F.col("rented_hours") > 0, F.col("revenue").cast("double") / F.col("rented_hours"))
    return sums.withColumn("revenue_per_hour", ratio)


def customer_lifetime_value(renter_feed: DataFrame, rent_feed: DataFrame, fine_feed: DataFrame, until: dt.datetime = DEFAULT_UNTIL) -> DataFrame:
    """Rental spend less unpaid fines of each customer, over the periods in which the customer was active.

    A rental or fine joins the customer's periods only through the month it falls in, so a customer with very
    many of both doesn't pair each with each.
    """
    end, month = ntz_literal(until), lambda c: F.trunc(F.to_date(c), "month")
    periods = (
        sat_customer_isactive(renter_feed).where(F.col("isactive") & (F.col("valid_from_dttm") < end))
        .select("customer_no", F.col("valid_from_dttm").alias("begun"), F.least(F.coalesce("valid_to_dttm", end), end).alias("ended"))
    )
    money = lambda c: c.cast("decimal(18,2)")
    events = latest_rentals(rent_feed).select(
        "customer_no", F.col("rent_start_dttm").alias("at"), money(F.col("rent_cost")).alias("spend"), money(F.lit(0)).alias("unpaid_fines")
    ).unionByName(
        latest_fines(fine_feed).where(~F.col("is_paid"))
        .select("customer_no", F.col("fixed_dttm").alias("at"), money(F.lit(0)).alias("spend"), money(F.col("cost")).alias("unpaid_fines"))
    )
    by_month = periods.withColumn("month", F.explode(F.sequence(month("begun"), month("ended"), F.expr("interval 1 month"))))
    sums = (
        events.withColumn("month", month("at")).join(by_month, ["customer_no", "month"]).where("begun <= at and at < ended")
        .groupBy("customer_no").agg(F.sum("spend").alias("spend"), F.sum("unpaid_fines").alias("unpaid_fines"))
    )
    days = periods.groupBy("customer_no").agg((F.sum(micros_between(F.col("begun"), F.col("ended"))) / 86_400_000_000.0).alias("active_days"))
    total = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("decimal(28,2)")
    return (
        renter_feed.select("customer_no").distinct().join(days, "customer_no", "left").join(sums, "customer_no", "left")
        .select(
            "customer_no", F.coalesce("active_days", F.lit(0.0)).alias("active_days"), total("spend").alias("spend"),
            total("unpaid_fines").alias("unpaid_fines"), (total("spend") - total("unpaid_fines")).cast("decimal(28,2)").alias("lifetime_value"),
        )
    )


def run_revenue_per_rented_hour_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return revenue_per_rented_hour_by_brand(t.rent_feed, t.car_feed)


def run_customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return customer_lifetime_value(t.renter_feed, t.rent_feed, t.fine_feed)
