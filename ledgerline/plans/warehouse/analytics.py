"""Questions asked of the car-rental warehouse: revenue, utilisation, double bookings,
licence checks, rate checks and per-customer and per-car summaries.

Rentals are always taken from their latest delivery (``feeds.latest_rentals``), so
corrections apply. Time-based questions avoid pairing rows: as-of lookups join on calendar
buckets, overlaps are counted as ranks, and daily utilisation splits each rental by day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import ntz_literal
from ledgerline.functions.numeric import hours_between
from ledgerline.functions.text import strip_ws
from ledgerline.operators.asof import lookup_as_of
from ledgerline.operators.history import validity_intervals
from ledgerline.operators.intervals import overlap_counts, split_by_day
from ledgerline.operators.sketches import approx_distinct
from ledgerline.plans.warehouse.feeds import (
    activity_history,
    latest_cars,
    latest_fines,
    latest_jobs,
    latest_rentals,
    rate_history,
)
from ledgerline.sources.tables import TableFolder

DEFAULT_OPEN_AT = dt.datetime(2026, 1, 1, 12, 0)
DEFAULT_ACTIVE_AT = dt.datetime(2026, 1, 1, 0, 0)

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

_RENTALS_SQL = """rentals AS (
    SELECT * FROM rent_feed
    QUALIFY row_number() OVER (PARTITION BY rent_code ORDER BY load_dttm DESC, source_id DESC,
        customer_no DESC, car_code DESC, rent_cost DESC, rent_start_dttm DESC, rent_end_dttm DESC) = 1
)"""

_CARS_SQL = """cars AS (
    SELECT * FROM car_feed
    QUALIFY row_number() OVER (PARTITION BY car_code ORDER BY changed_at DESC, load_dttm DESC, source_id DESC,
        car_model DESC, brand DESC, release_year DESC, model_year DESC, cost_per_hour DESC) = 1
)"""

_RATES_SQL = """win AS (
    SELECT * FROM car_feed
    QUALIFY row_number() OVER (PARTITION BY car_code, changed_at ORDER BY load_dttm DESC, source_id DESC, cost_per_hour DESC) = 1
),
marked AS (
    SELECT *, row_number() OVER w AS rn, lag(cost_per_hour) OVER w AS prev
    FROM win WINDOW w AS (PARTITION BY car_code ORDER BY changed_at)
),
rates AS (
    SELECT car_code, cost_per_hour, changed_at AS valid_from,
           lead(changed_at) OVER (PARTITION BY car_code ORDER BY changed_at) AS valid_to
    FROM marked WHERE rn = 1 OR prev IS DISTINCT FROM cost_per_hour
)"""

REVENUE_BY_BRAND_MONTH_SQL = rf"""WITH {_RENTALS_SQL}, {_CARS_SQL}
SELECT lower(regexp_replace(c.brand, '^\s+|\s+$', '', 'g')) AS brand_key,
       CAST(date_trunc('month', r.rent_start_dttm) AS DATE) AS month,
       count(*) AS n_rentals, sum(r.rent_cost) AS revenue
FROM rentals r LEFT JOIN cars c USING (car_code)
GROUP BY 1, 2"""

CAR_UTILIZATION_DAILY_SQL = f"""WITH {_RENTALS_SQL},
ok AS (SELECT * FROM rentals WHERE rent_end_dttm IS NOT NULL AND rent_end_dttm > rent_start_dttm),
days AS (
    SELECT car_code, rent_code, rent_start_dttm AS s, rent_end_dttm AS e,
           unnest(generate_series(CAST(rent_start_dttm AS DATE), CAST(rent_end_dttm - INTERVAL 1 MICROSECOND AS DATE), INTERVAL 1 DAY)) AS d
    FROM ok
)
SELECT car_code, CAST(d AS DATE) AS day,
       sum(CAST(epoch_us(least(e, d + INTERVAL 1 DAY)) - epoch_us(greatest(s, d)) AS DOUBLE) / 3600000000) AS rented_hours,
       count(*) AS n_rentals
FROM days GROUP BY 1, 2"""

OPEN_RENTALS_AS_OF_SQL = f"""WITH {_RENTALS_SQL}
SELECT rent_code, customer_no, car_code, rent_start_dttm, rent_end_dttm FROM rentals
WHERE rent_start_dttm <= TIMESTAMP '2026-01-01 12:00:00'
  AND (rent_end_dttm IS NULL OR TIMESTAMP '2026-01-01 12:00:00' < rent_end_dttm)"""

OVERLAPPING_RENTALS_PER_CAR_SQL = f"""WITH {_RENTALS_SQL},
ok AS (SELECT * FROM rentals WHERE rent_end_dttm IS NULL OR rent_end_dttm >= rent_start_dttm)
SELECT a.rent_code, a.car_code, count(*) AS n_overlaps
FROM ok a JOIN ok b ON a.car_code = b.car_code AND a.rent_code <> b.rent_code
 AND a.rent_start_dttm < coalesce(b.rent_end_dttm, TIMESTAMP '9999-12-31')
 AND b.rent_start_dttm < coalesce(a.rent_end_dttm, TIMESTAMP '9999-12-31')
GROUP BY 1, 2"""

RENTAL_RATE_AS_OF_START_SQL = f"""WITH {_RENTALS_SQL}, {_RATES_SQL}
SELECT r.rent_code, r.car_code, r.rent_start_dttm, v.cost_per_hour AS rate_at_start, v.valid_from AS rate_valid_from
FROM rentals r LEFT JOIN rates v ON v.car_code = r.car_code AND v.valid_from <= r.rent_start_dttm
 AND (v.valid_to IS NULL OR r.rent_start_dttm < v.valid_to)"""

RENTAL_COST_MISMATCH_SQL = f"""WITH {_RENTALS_SQL}, {_RATES_SQL},
x AS (
    SELECT r.rent_code, r.car_code, r.rent_cost,
           CAST(v.cost_per_hour AS DOUBLE) * (CAST(epoch_us(r.rent_end_dttm) - epoch_us(r.rent_start_dttm) AS DOUBLE) / 3600000000) AS expected_cost
    FROM rentals r LEFT JOIN rates v ON v.car_code = r.car_code AND v.valid_from <= r.rent_start_dttm
     AND (v.valid_to IS NULL OR r.rent_start_dttm < v.valid_to)
    WHERE r.rent_cost IS NOT NULL AND r.rent_end_dttm IS NOT NULL
)
SELECT rent_code, car_code, rent_cost, expected_cost, (CAST(rent_cost AS DOUBLE) - expected_cost) / expected_cost AS rel_diff
FROM x WHERE expected_cost > 0 AND abs(CAST(rent_cost AS DOUBLE) - expected_cost) > 0.1 * expected_cost"""

CUSTOMER_RENTAL_SUMMARY_SQL = f"""WITH {_RENTALS_SQL}
SELECT customer_no, count(*) AS n_rentals, sum(rent_cost) AS total_cost,
       min(rent_start_dttm) AS first_start, max(rent_start_dttm) AS last_start
FROM rentals GROUP BY customer_no"""

MAINTENANCE_DOWNTIME_BY_CAR_SQL = """WITH jobs AS (
    SELECT * FROM service_jobs
    QUALIFY row_number() OVER (PARTITION BY job_no ORDER BY load_dttm DESC, source_id DESC,
        car_code DESC, job_type DESC, start_dttm DESC, end_dttm DESC, cost DESC) = 1
)
SELECT car_code, count(*) AS n_jobs, count(*) FILTER (WHERE end_dttm IS NULL) AS open_jobs,
       sum(CAST(epoch_us(end_dttm) - epoch_us(start_dttm) AS DOUBLE) / 3600000000) AS downtime_hours,
       sum(cost) AS total_cost
FROM jobs GROUP BY car_code"""

UNPAID_FINES_BY_CUSTOMER_SQL = """WITH fines AS (
    SELECT * FROM fine_feed
    QUALIFY row_number() OVER (PARTITION BY customer_no, fixed_dttm ORDER BY load_dttm DESC, is_paid DESC, source_id DESC,
        fine_reason DESC, place DESC, cost DESC) = 1
)
SELECT customer_no, count(*) AS n_unpaid, sum(cost) AS unpaid_cost, min(fixed_dttm) AS oldest_unpaid
FROM fines WHERE NOT is_paid GROUP BY customer_no"""

CUSTOMERS_ACTIVE_AS_OF_SQL = """WITH win AS (
    SELECT * FROM renter_feed
    QUALIFY row_number() OVER (PARTITION BY customer_no, changed_at ORDER BY load_dttm DESC, source_id DESC, isactive DESC) = 1
),
marked AS (
    SELECT *, row_number() OVER w AS rn, lag(isactive) OVER w AS prev
    FROM win WINDOW w AS (PARTITION BY customer_no ORDER BY changed_at)
),
hist AS (
    SELECT customer_no, isactive, changed_at AS valid_from,
           lead(changed_at) OVER (PARTITION BY customer_no ORDER BY changed_at) AS valid_to
    FROM marked WHERE rn = 1 OR prev IS DISTINCT FROM isactive
),
at_time AS (
    SELECT * FROM hist WHERE valid_from <= TIMESTAMP '2026-01-01 00:00:00'
      AND (valid_to IS NULL OR TIMESTAMP '2026-01-01 00:00:00' < valid_to)
)
SELECT c.customer_no, a.isactive, a.valid_from AS valid_from_dttm
FROM (SELECT DISTINCT customer_no FROM renter_feed) c LEFT JOIN at_time a USING (customer_no)"""

RENTALS_WITHOUT_VALID_LICENCE_SQL = f"""WITH {_RENTALS_SQL},
ver AS (
    SELECT * FROM renter_feed
    QUALIFY row_number() OVER (PARTITION BY customer_no, changed_at ORDER BY load_dttm DESC, source_id DESC,
        licence_num DESC, licence_valid_from DESC, licence_valid_to DESC) = 1
),
pick AS (
    SELECT r.rent_code, r.customer_no, r.rent_start_dttm,
           (SELECT max(changed_at) FROM ver v WHERE v.customer_no = r.customer_no AND v.changed_at <= r.rent_start_dttm) AS at_ver
    FROM rentals r
),
j AS (
    SELECT p.*, v.changed_at AS found, v.licence_num, v.licence_valid_from, v.licence_valid_to
    FROM pick p LEFT JOIN ver v ON v.customer_no = p.customer_no AND v.changed_at = p.at_ver
),
r AS (
    SELECT rent_code, customer_no, rent_start_dttm,
           CASE WHEN found IS NULL THEN 'unknown_customer'
                WHEN licence_num IS NULL THEN 'no_licence'
                WHEN NOT (coalesce(licence_valid_from <= rent_start_dttm, TRUE) AND coalesce(rent_start_dttm < licence_valid_to, TRUE))
                THEN 'not_valid' END AS reason
    FROM j
)
SELECT * FROM r WHERE reason IS NOT NULL"""

# ---------------------------------------------------------------------------
# Analyses


def revenue_by_brand_month(rent_feed: DataFrame, car_feed: DataFrame) -> DataFrame:
    rentals = latest_rentals(rent_feed)
    brands = latest_cars(car_feed).select("car_code", F.lower(strip_ws(F.col("brand"))).alias("brand_key"))
    return (
        rentals.join(brands, "car_code", "left")
        .groupBy("brand_key", F.trunc(F.to_date("rent_start_dttm"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_rentals"), F.sum("rent_cost").alias("revenue"))
    )


def car_utilization_daily(rent_feed: DataFrame) -> DataFrame:
    """Hours each car was rented on each day, overlaps counted twice; open rentals excluded."""
    rentals = latest_rentals(rent_feed).where(F.col("rent_end_dttm") > F.col("rent_start_dttm"))
    days = split_by_day(rentals.select("car_code", "rent_start_dttm", "rent_end_dttm"), "rent_start_dttm", "rent_end_dttm")
    return days.groupBy("car_code", "day").agg(
        F.sum("covered_hours").alias("rented_hours"), F.count(F.lit(1)).alias("n_rentals")
    )


def open_rentals_as_of(rent_feed: DataFrame, at: dt.datetime = DEFAULT_OPEN_AT) -> DataFrame:
    moment = ntz_literal(at)
    r = latest_rentals(rent_feed)
    return r.where(
        (F.col("rent_start_dttm") <= moment) & (F.col("rent_end_dttm").isNull() | (moment < F.col("rent_end_dttm")))
    ).select("rent_code", "customer_no", "car_code", "rent_start_dttm", "rent_end_dttm")


def overlapping_rentals_per_car(rent_feed: DataFrame) -> DataFrame:
    """Rentals overlapping another rental of the same car, with how many they overlap."""
    r = latest_rentals(rent_feed).where(
        F.col("rent_end_dttm").isNull() | (F.col("rent_end_dttm") >= F.col("rent_start_dttm"))
    )
    counts = overlap_counts(r, ["car_code"], "rent_code", "rent_start_dttm", "rent_end_dttm")
    return counts.where(F.col("n_overlaps") > 0).select("rent_code", "car_code", "n_overlaps")


def rental_rate_as_of_start(rent_feed: DataFrame, car_feed: DataFrame) -> DataFrame:
    r = latest_rentals(rent_feed).select("rent_code", "car_code", "rent_start_dttm")
    return lookup_as_of(
        r,
        rate_history(car_feed),
        ["car_code"],
        "rent_start_dttm",
        {"cost_per_hour": "rate_at_start", "valid_from_dttm": "rate_valid_from"},
    )


def rental_cost_mismatch(rent_feed: DataFrame, car_feed: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Rentals whose cost differs from rate-at-start times rented hours by more than ``threshold``."""
    r = latest_rentals(rent_feed).where(F.col("rent_cost").isNotNull() & F.col("rent_end_dttm").isNotNull())
    rated = lookup_as_of(
        r.select("rent_code", "car_code", "rent_cost", "rent_start_dttm", "rent_end_dttm"),
        rate_history(car_feed),
        ["car_code"],
        "rent_start_dttm",
        {"cost_per_hour": "rate"},
    )
    expected = F.col("rate").cast("double") * hours_between(F.col("rent_start_dttm"), F.col("rent_end_dttm"))
    cost = F.col("rent_cost").cast("double")
    return (
        rated.withColumn("expected_cost", expected)
        .where((F.col("expected_cost") > 0) & (F.abs(cost - F.col("expected_cost")) > F.lit(threshold) * F.col("expected_cost")))
        .select("rent_code", "car_code", "rent_cost", "expected_cost", ((cost - F.col("expected_cost")) / F.col("expected_cost")).alias("rel_diff"))
    )


def customer_rental_summary(rent_feed: DataFrame) -> DataFrame:
    r = latest_rentals(rent_feed)
    return r.groupBy("customer_no").agg(
        F.count(F.lit(1)).alias("n_rentals"),
        F.sum("rent_cost").alias("total_cost"),
        F.min("rent_start_dttm").alias("first_start"),
        F.max("rent_start_dttm").alias("last_start"),
    )


def maintenance_downtime_by_car(service_jobs: DataFrame) -> DataFrame:
    jobs = latest_jobs(service_jobs)
    return jobs.groupBy("car_code").agg(
        F.count(F.lit(1)).alias("n_jobs"),
        F.count_if(F.col("end_dttm").isNull()).alias("open_jobs"),
        F.sum(hours_between(F.col("start_dttm"), F.col("end_dttm"))).alias("downtime_hours"),
        F.sum("cost").alias("total_cost"),
    )


def unpaid_fines_by_customer(fine_feed: DataFrame) -> DataFrame:
    fines = latest_fines(fine_feed).where(~F.col("is_paid"))
    return fines.groupBy("customer_no").agg(
        F.count(F.lit(1)).alias("n_unpaid"), F.sum("cost").alias("unpaid_cost"), F.min("fixed_dttm").alias("oldest_unpaid")
    )


def customers_active_as_of(renter_feed: DataFrame, at: dt.datetime = DEFAULT_ACTIVE_AT) -> DataFrame:
    """Each customer's activity flag valid at ``at`` (NULL before the first version)."""
    moment = ntz_literal(at)
    hist = activity_history(renter_feed)
    valid = hist.where(
        (F.col("valid_from_dttm") <= moment) & (F.col("valid_to_dttm").isNull() | (moment < F.col("valid_to_dttm")))
    ).select("customer_no", "isactive", "valid_from_dttm")
    customers = renter_feed.select("customer_no").distinct()
    return customers.join(valid, "customer_no", "left")


def rentals_without_valid_licence(rent_feed: DataFrame, renter_feed: DataFrame) -> DataFrame:
    """Rentals whose customer had no valid licence at the start, with the reason."""
    r = latest_rentals(rent_feed).select("rent_code", "customer_no", "rent_start_dttm")
    licence_history = validity_intervals(
        renter_feed, ["customer_no"], "changed_at", ["licence_num", "licence_valid_from", "licence_valid_to"], carry=()
    )
    at_start = lookup_as_of(
        r,
        licence_history,
        ["customer_no"],
        "rent_start_dttm",
        {"valid_from_dttm": "_version", "licence_num": "_num", "licence_valid_from": "_from", "licence_valid_to": "_to"},
    )
    start = F.col("rent_start_dttm")
    valid = F.coalesce(F.col("_from") <= start, F.lit(True)) & F.coalesce(start < F.col("_to"), F.lit(True))
    reason = (
        F.when(F.col("_version").isNull(), F.lit("unknown_customer"))
        .when(F.col("_num").isNull(), F.lit("no_licence"))
        .when(~valid, F.lit("not_valid"))
    )
    return at_start.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "rent_code", "customer_no", "rent_start_dttm", "reason"
    )


def approx_distinct_customers_per_car(rent_feed: DataFrame) -> DataFrame:
    return approx_distinct(rent_feed, ["car_code"], "customer_no", "approx_customers")


# ---------------------------------------------------------------------------
# Entry points


def _t(spark: SparkSession, folder: str) -> TableFolder:
    return TableFolder(spark, folder)


def run_revenue_by_brand_month(spark, folder):
    t = _t(spark, folder)
    return revenue_by_brand_month(t.rent_feed, t.car_feed)


def run_car_utilization_daily(spark, folder):
    return car_utilization_daily(_t(spark, folder).rent_feed)


def run_open_rentals_as_of(spark, folder):
    return open_rentals_as_of(_t(spark, folder).rent_feed)


def run_overlapping_rentals_per_car(spark, folder):
    return overlapping_rentals_per_car(_t(spark, folder).rent_feed)


def run_rental_rate_as_of_start(spark, folder):
    t = _t(spark, folder)
    return rental_rate_as_of_start(t.rent_feed, t.car_feed)


def run_rental_cost_mismatch(spark, folder):
    t = _t(spark, folder)
    return rental_cost_mismatch(t.rent_feed, t.car_feed)


def run_customer_rental_summary(spark, folder):
    return customer_rental_summary(_t(spark, folder).rent_feed)


def run_maintenance_downtime_by_car(spark, folder):
    return maintenance_downtime_by_car(_t(spark, folder).service_jobs)


def run_unpaid_fines_by_customer(spark, folder):
    return unpaid_fines_by_customer(_t(spark, folder).fine_feed)


def run_customers_active_as_of(spark, folder):
    return customers_active_as_of(_t(spark, folder).renter_feed)


def run_rentals_without_valid_licence(spark, folder):
    t = _t(spark, folder)
    return rentals_without_valid_licence(t.rent_feed, t.renter_feed)


def run_approx_distinct_customers_per_car(spark, folder):
    return approx_distinct_customers_per_car(_t(spark, folder).rent_feed)


# ---------------------------------------------------------------------------
# Further questions of the warehouse

DEFAULT_AGEING_AT = dt.datetime(2026, 7, 1)

CUSTOMER_ACTIVITY_CHANGES_BY_MONTH_SQL = """WITH win AS (
    SELECT * FROM renter_feed
    QUALIFY row_number() OVER (PARTITION BY customer_no, changed_at ORDER BY load_dttm DESC, source_id DESC, isactive DESC) = 1
),
marked AS (
    SELECT *, row_number() OVER w AS rn, lag(isactive) OVER w AS prev
    FROM win WINDOW w AS (PARTITION BY customer_no ORDER BY changed_at)
),
changes AS (SELECT * FROM marked WHERE rn > 1 AND prev IS DISTINCT FROM isactive)
SELECT CAST(date_trunc('month', changed_at) AS DATE) AS month,
       count(*) FILTER (WHERE isactive) AS n_activated,
       count(*) FILTER (WHERE NOT isactive OR isactive IS NULL) AS n_deactivated
FROM changes GROUP BY 1"""

CAR_RATE_CHANGES_BY_BRAND_SQL = rf"""WITH {_RATES_SQL}, {_CARS_SQL},
steps AS (
    SELECT car_code, valid_from, cost_per_hour,
           lag(cost_per_hour) OVER (PARTITION BY car_code ORDER BY valid_from) AS prev,
           row_number() OVER (PARTITION BY car_code ORDER BY valid_from) AS step
    FROM rates
)
SELECT lower(regexp_replace(c.brand, '^\s+|\s+$', '', 'g')) AS brand_key,
       CAST(date_trunc('month', s.valid_from) AS DATE) AS month,
       count(*) AS n_changes,
       count(*) FILTER (WHERE s.cost_per_hour > s.prev) AS n_increases,
       count(*) FILTER (WHERE s.cost_per_hour < s.prev) AS n_decreases
FROM steps s LEFT JOIN cars c USING (car_code)
WHERE s.step > 1
GROUP BY 1, 2"""

UNPAID_FINE_AGEING_SQL = """WITH fines AS (
    SELECT * FROM fine_feed
    QUALIFY row_number() OVER (PARTITION BY customer_no, fixed_dttm ORDER BY load_dttm DESC, is_paid DESC, source_id DESC,
        fine_reason DESC, place DESC, cost DESC) = 1
),
aged AS (
    SELECT cost, datediff('day', CAST(fixed_dttm AS DATE), DATE '2026-07-01') AS days FROM fines
    WHERE NOT is_paid AND fixed_dttm <= TIMESTAMP '2026-07-01 00:00:00'
)
SELECT CASE WHEN days <= 30 THEN '0-30' WHEN days <= 90 THEN '31-90' WHEN days <= 180 THEN '91-180' ELSE '181+' END AS age_bucket,
       count(*) AS n_fines, sum(cost) AS unpaid_cost
FROM aged GROUP BY 1"""


def customer_activity_changes_by_month(renter_feed: DataFrame) -> DataFrame:
    """Per calendar month, how many customers were activated and deactivated.

    A change is every version of the activity history after a customer's first; its month
    is that of its business time, so late-delivered changes count where they belong.
    """
    hist = activity_history(renter_feed)
    first = hist.groupBy("customer_no").agg(F.min("valid_from_dttm").alias("_first"))
    changes = hist.join(first, "customer_no").where(F.col("valid_from_dttm") > F.col("_first"))
    return changes.groupBy(F.trunc(F.to_date("valid_from_dttm"), "month").alias("month")).agg(
        F.count_if(F.col("isactive")).alias("n_activated"),
        F.count_if(~F.coalesce(F.col("isactive"), F.lit(False))).alias("n_deactivated"),
    )


def car_rate_changes_by_brand(car_feed: DataFrame) -> DataFrame:
    """Hourly-rate changes per car brand and month, split into increases and decreases."""
    rates = rate_history(car_feed)
    first = rates.groupBy("car_code").agg(F.min("valid_from_dttm").alias("_first"))
    # The previous rate of a version is the one whose interval ends where it starts.
    previous = rates.select("car_code", F.col("valid_to_dttm").alias("valid_from_dttm"), F.col("cost_per_hour").alias("_prev"))
    steps = (
        rates.join(first, "car_code")
        .where(F.col("valid_from_dttm") > F.col("_first"))
        .join(previous, ["car_code", "valid_from_dttm"], "left")
    )
    brands = latest_cars(car_feed).select("car_code", F.lower(strip_ws(F.col("brand"))).alias("brand_key"))
    return (
        steps.join(brands, "car_code", "left")
        .groupBy("brand_key", F.trunc(F.to_date("valid_from_dttm"), "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_changes"),
            F.count_if(F.col("cost_per_hour") > F.col("_prev")).alias("n_increases"),
            F.count_if(F.col("cost_per_hour") < F.col("_prev")).alias("n_decreases"),
        )
    )


def unpaid_fine_ageing(fine_feed: DataFrame, at: dt.datetime = DEFAULT_AGEING_AT) -> DataFrame:
    """Unpaid fines fixed by ``at``, bucketed by days since fixing, with their total cost."""
    moment = ntz_literal(at)
    fines = latest_fines(fine_feed).where(~F.col("is_paid") & (F.col("fixed_dttm") <= moment))
    days = F.datediff(F.to_date(moment), F.to_date("fixed_dttm"))
    bucket = (
        F.when(days <= 30, F.lit("0-30")).when(days <= 90, F.lit("31-90")).when(days <= 180, F.lit("91-180")).otherwise(F.lit("181+"))
    )
    return fines.groupBy(bucket.alias("age_bucket")).agg(F.count(F.lit(1)).alias("n_fines"), F.sum("cost").alias("unpaid_cost"))


def run_customer_activity_changes_by_month(spark, folder):
    return customer_activity_changes_by_month(_t(spark, folder).renter_feed)


def run_car_rate_changes_by_brand(spark, folder):
    return car_rate_changes_by_brand(_t(spark, folder).car_feed)


def run_unpaid_fine_ageing(spark, folder):
    return unpaid_fine_ageing(_t(spark, folder).fine_feed)
