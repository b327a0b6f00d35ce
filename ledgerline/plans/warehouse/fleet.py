"""Size and quality of the fleet: how many cars a brand needed at once, and which cars nothing beats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.numeric import micros_between
from ledgerline.functions.text import fold_name
from ledgerline.operators.intervals import next_later, running_totals
from ledgerline.operators.latest import latest_per_key
from ledgerline.operators.skyline import skyline
from ledgerline.plans.warehouse.feeds import latest_cars, latest_jobs
from ledgerline.sources.tables import TableFolder

_CARS_SQL = r"""cars AS (
    SELECT *, lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS brand_key FROM car_feed
    QUALIFY row_number() OVER (PARTITION BY car_code ORDER BY changed_at DESC, load_dttm DESC, source_id DESC,
        car_model DESC, brand DESC, release_year DESC, model_year DESC, cost_per_hour DESC) = 1
)"""

FLEET_PEAK_DEMAND_SQL = f"""WITH {_CARS_SQL},
rentals AS (
    SELECT * FROM rent_feed
    QUALIFY row_number() OVER (PARTITION BY rent_code ORDER BY load_dttm DESC, source_id DESC, rent_end_dttm DESC NULLS FIRST) = 1
),
lasting AS (
    SELECT c.brand_key, a.rent_start_dttm AS begins, coalesce(a.rent_end_dttm, (SELECT min(b.rent_start_dttm) FROM rentals b
        WHERE b.car_code = a.car_code AND b.rent_start_dttm > a.rent_start_dttm)) AS until
    FROM rentals a LEFT JOIN cars c USING (car_code)
),
events AS (
    SELECT brand_key, begins AS moment, 1 AS change FROM lasting WHERE until IS NULL OR until > begins
    UNION ALL SELECT brand_key, until, -1 FROM lasting WHERE until > begins
),
swept AS (
    SELECT brand_key, moment, sum(sum(change)) OVER w AS n, lead(moment) OVER w AS next_moment FROM events GROUP BY brand_key, moment
    WINDOW w AS (PARTITION BY brand_key ORDER BY moment)
)
SELECT s.brand_key, (SELECT count(*) FROM cars c WHERE c.brand_key IS NOT DISTINCT FROM s.brand_key) AS n_cars,
    CAST(any_value(n) AS BIGINT) AS peak_rentals, min(moment) AS peak_from,
    CASE WHEN count(next_moment) = count(*) THEN sum(epoch_us(next_moment) - epoch_us(moment)) / 3600000000.0 END AS peak_hours
FROM (SELECT * FROM swept QUALIFY rank() OVER (PARTITION BY brand_key ORDER BY n DESC) = 1) s GROUP BY s.brand_key"""

UNBEATEN_CARS_SQL = f"""WITH {_CARS_SQL},
jobs AS (
    SELECT * FROM service_jobs
    QUALIFY row_number() OVER (PARTITION BY job_no ORDER BY load_dttm DESC, source_id DESC,
        car_code DESC, job_type DESC, start_dttm DESC, end_dttm DESC, cost DESC) = 1
),
found AS (
    SELECT c.car_code, c.cost_per_hour, c.model_year,
        coalesce((SELECT sum(epoch_us(end_dttm) - epoch_us(start_dttm)) FROM jobs j WHERE j.car_code = c.car_code), 0) AS down
    FROM cars c WHERE c.cost_per_hour IS NOT NULL AND c.model_year IS NOT NULL
)
SELECT car_code, cost_per_hour, model_year, down / 3600000000.0 AS downtime_hours FROM found a
WHERE NOT EXISTS (SELECT 1 FROM found b WHERE b.cost_per_hour <= a.cost_per_hour AND b.model_year >= a.model_year AND b.down <= a.down
    AND (b.cost_per_hour < a.cost_per_hour OR b.model_year > a.model_year OR b.down < a.down))"""

MICROS_PER_HOUR = 3.6e9


def fleet_peak_demand(rent_feed: DataFrame, car_feed: DataFrame) -> DataFrame:
    """Most rentals of each brand in progress at once, since when and for how long, beside the number of its cars.

    A rental without an end lasts until the car's next one begins. The rentals in progress are a running total of
    starts and ends, kept by day and within each day, so no brand's history passes through one task.
    """
    # Brands are prefixed, so that the unknown brand is a key like any other.
    brand = F.coalesce(F.concat(F.lit("="), fold_name(F.col("brand"))), F.lit("")).alias("brand")
    cars = latest_cars(car_feed).select("car_code", brand)
    order = ["load_dttm", "source_id", F.col("rent_end_dttm").isNull(), "rent_end_dttm"]
    rentals = latest_per_key(rent_feed, ["rent_code"], order, payload=["car_code", "rent_start_dttm", "rent_end_dttm"])
    following = next_later(rentals, "car_code", "rent_start_dttm", "next_start")
    lasting = (
        rentals.join(following, ["car_code", "rent_start_dttm"], "left").join(cars, "car_code", "left").fillna("", ["brand"])
        .select("brand", F.col("rent_start_dttm").alias("begins"), F.coalesce("rent_end_dttm", "next_start").alias("until"))
        .where("until is null or until > begins")
    )
    change = lambda at, by: F.struct(F.col(at).alias("at"), F.lit(by).alias("change"))
    events = lasting.select("brand", F.explode(F.array(change("begins", 1), change("until", -1))).alias("e")).select("brand", "e.*")
    instants = events.where("at is not null").groupBy("brand", "at").agg(F.sum("change").alias("change"))
    swept = running_totals(instants, ["brand"], "at", "at", ["change"]).join(next_later(instants, "brand", "at", "next_at"), ["brand", "at"])
    levels = swept.groupBy("brand", F.col("change_upto").alias("n")).agg(
        F.min("at").alias("since"), F.sum(micros_between(F.col("at"), F.col("next_at"))).alias("micros"), F.bool_or(F.col("next_at").isNull()).alias("endless")
    )
    peaks = levels.groupBy("brand").agg(F.max_by(F.struct("n", "since", "micros", "endless"), "n").alias("peak"))
    return peaks.join(cars.groupBy("brand").agg(F.count("*").alias("n_cars")), "brand", "left").select(
        F.when(F.col("brand") != "", F.substring("brand", 2, 1_000_000)).alias("brand_key"), F.coalesce("n_cars", F.lit(0).cast("long")).alias("n_cars"),
        F.col("peak.n").alias("peak_rentals"), F.col("peak.since").alias("peak_from"),
        F.when(~F.col("peak.endless"), F.col("peak.micros") / MICROS_PER_HOUR).alias("peak_hours"),
    )


def unbeaten_cars(car_feed: DataFrame, service_jobs: DataFrame) -> DataFrame:
    """Cars that no car beats on hourly rate, model year and maintenance downtime together."""
    downtime = F.sum(micros_between(F.col("start_dttm"), F.col("end_dttm"))).alias("down")
    jobs = latest_jobs(service_jobs).groupBy("car_code").agg(downtime)
    cars = latest_cars(car_feed).where("cost_per_hour is not null and model_year is not null").select("car_code", "cost_per_hour", "model_year")
    measured = cars.join(jobs, "car_code", "left").fillna(0, ["down"]).withColumns(
        {"cents": (F.col("cost_per_hour") * 100).cast("long"), "age": -F.col("model_year").cast("long")}
    )
    return skyline(measured, ["cents", "age", "down"]).select("car_code", "cost_per_hour", "model_year", (F.col("down") / MICROS_PER_HOUR).alias("downtime_hours"))


def run_fleet_peak_demand(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return fleet_peak_demand(t.rent_feed, t.car_feed)


def run_unbeaten_cars(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return unbeaten_cars(t.car_feed, t.service_jobs)
