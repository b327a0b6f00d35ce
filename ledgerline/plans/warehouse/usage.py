"""Who has a car at a moment: which cars are free, and which rental a fine belongs to.

A rental or a service job without an end lasts until the next later start of a rental of the same car,
or for ever if there is none.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import ntz_literal
from ledgerline.functions.numeric import micros_between
from ledgerline.operators.intervals import next_later, running_totals
from ledgerline.plans.warehouse.feeds import car_events, latest_fines, latest_jobs, latest_rentals
from ledgerline.sources.tables import TableFolder

DEFAULT_AT = dt.datetime(2026, 1, 1, 12, 0)

_RENTALS_SQL = """rentals AS (
    SELECT * FROM rent_feed
    QUALIFY row_number() OVER (PARTITION BY rent_code ORDER BY load_dttm DESC, source_id DESC,
        customer_no DESC, car_code DESC, rent_cost DESC, rent_start_dttm DESC, rent_end_dttm DESC) = 1
),
lasting AS (
    SELECT a.*, coalesce(a.rent_end_dttm, (SELECT min(b.rent_start_dttm) FROM rentals b
        WHERE b.car_code = a.car_code AND b.rent_start_dttm > a.rent_start_dttm), TIMESTAMP '9999-12-31') AS until
    FROM rentals a
)"""

FLEET_AVAILABILITY_AS_OF_SQL = rf"""WITH {_RENTALS_SQL},
jobs AS (
    SELECT * FROM service_jobs
    QUALIFY row_number() OVER (PARTITION BY job_no ORDER BY load_dttm DESC, source_id DESC,
        car_code DESC, job_type DESC, start_dttm DESC, end_dttm DESC, cost DESC) = 1
),
busy AS (
    SELECT a.car_code FROM jobs a WHERE a.start_dttm <= TIMESTAMP '2026-01-01 12:00:00'
     AND coalesce(a.end_dttm, (SELECT min(b.rent_start_dttm) FROM rentals b
        WHERE b.car_code = a.car_code AND b.rent_start_dttm > a.start_dttm), TIMESTAMP '9999-12-31') > TIMESTAMP '2026-01-01 12:00:00'
),
rented AS (
    SELECT car_code FROM lasting
    WHERE rent_start_dttm <= TIMESTAMP '2026-01-01 12:00:00' AND TIMESTAMP '2026-01-01 12:00:00' < until
),
seen AS (
    SELECT r.car_code, e.place, e.event_dttm FROM rent_events e JOIN rentals r USING (rent_code)
    WHERE lower(regexp_replace(e.event_kind, '^\s+|\s+$', '', 'g')) IN ('open', 'close')
     AND e.place IS NOT NULL AND e.event_dttm <= TIMESTAMP '2026-01-01 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY r.car_code ORDER BY e.event_dttm DESC, e.load_dttm DESC NULLS LAST, e.place) = 1
)
SELECT c.car_code, r.car_code IS NOT NULL AS is_rented, b.car_code IS NOT NULL AS in_service,
       r.car_code IS NULL AND b.car_code IS NULL AS is_available, s.place AS last_place, s.event_dttm AS last_seen
FROM (SELECT DISTINCT car_code FROM car_feed) c LEFT JOIN (SELECT DISTINCT car_code FROM rented) r USING (car_code)
LEFT JOIN (SELECT DISTINCT car_code FROM busy) b USING (car_code) LEFT JOIN seen s USING (car_code)"""

FINE_RENTAL_ATTRIBUTION_SQL = f"""WITH {_RENTALS_SQL},
fines AS (
    SELECT * FROM fine_feed
    QUALIFY row_number() OVER (PARTITION BY customer_no, fixed_dttm ORDER BY load_dttm DESC, is_paid DESC, source_id DESC,
        fine_reason DESC, place DESC, cost DESC) = 1
)
SELECT f.customer_no, f.fixed_dttm, f.cost, f.is_paid, count(r.rent_code) AS n_rentals,
       CASE WHEN count(r.rent_code) = 1 THEN min(r.rent_code) END AS rent_code,
       CASE WHEN count(r.rent_code) = 1 THEN min(r.car_code) END AS car_code
FROM fines f LEFT JOIN lasting r ON r.customer_no = f.customer_no AND r.rent_start_dttm <= f.fixed_dttm AND f.fixed_dttm < r.until
GROUP BY 1, 2, 3, 4"""


def fleet_availability_as_of(
    car_feed: DataFrame, rent_feed: DataFrame, service_jobs: DataFrame, rent_events: DataFrame, at: dt.datetime = DEFAULT_AT
) -> DataFrame:
    """Whether each car is rented, in service or free at ``at``, and where it was last opened or closed.

    What has no end still lasts at ``at`` exactly when no rental of the car has started since, so the latest
    start up to then decides, and everything is an aggregation per car.
    """
    moment = ntz_literal(at)
    rentals = latest_rentals(rent_feed)

    def use(start: str, end: str, name: str) -> list[Column]:
        begun = F.col(start) <= moment
        return [
            F.coalesce(F.bool_or(begun & (moment < F.col(end))), F.lit(False)).alias(f"{name}_now"),
            F.max(F.when(begun & F.col(end).isNull(), F.col(start))).alias(f"{name}_open"),
        ]

    last_start = F.max(F.when(F.col("rent_start_dttm") <= moment, F.col("rent_start_dttm"))).alias("last_start")
    rented = rentals.groupBy("car_code").agg(*use("rent_start_dttm", "rent_end_dttm", "rent"), last_start)
    served = latest_jobs(service_jobs).groupBy("car_code").agg(*use("start_dttm", "end_dttm", "job"))
    age = lambda c: F.coalesce(micros_between(F.col(c), moment), F.lit((1 << 63) - 1))
    latest = lambda c: F.min(c).alias("seen")
    seen = (
        car_events(rent_events).where(F.col("place").isNotNull() & (F.col("event_dttm") <= moment))
        .groupBy("rent_code").agg(latest(F.struct(age("event_dttm").alias("age"), age("load_dttm").alias("load_age"), "place", "event_dttm")))
        .join(rentals.select("rent_code", "car_code"), "rent_code").groupBy("car_code").agg(latest("seen"))
    )
    lasts = lambda name: F.coalesce(F.col(f"{name}_now"), F.lit(False)) | F.coalesce(
        F.col(f"{name}_open") >= F.coalesce("last_start", f"{name}_open"), F.lit(False)
    )
    return (
        car_feed.select("car_code").distinct()
        .join(rented, "car_code", "left").join(served, "car_code", "left").join(seen, "car_code", "left")
        .select("car_code", lasts("rent").alias("is_rented"), lasts("job").alias("in_service"), F.col("seen.place").alias("last_place"), F.col("seen.event_dttm").alias("last_seen"))
        .select("car_code", "is_rented", "in_service", (~F.col("is_rented") & ~F.col("in_service")).alias("is_available"), "last_place", "last_seen")
    )


def fine_rental_attribution(fine_feed: DataFrame, rent_feed: DataFrame) -> DataFrame:
    """Each fine with the number of the customer's rentals at that moment, and the rental if there is just one.

    Starts, ends and fines of a customer are swept in order of time. A running count tells how many rentals
    last, and the exclusive or of their hashes names the rental when there is one; fines and rentals are
    never paired.
    """
    rentals = latest_rentals(rent_feed).select(
        "rent_code", "customer_no", "car_code", "rent_start_dttm", "rent_end_dttm", F.xxhash64("rent_code").alias("mark")
    )
    unended = rentals.where(F.col("rent_end_dttm").isNull()).join(
        next_later(rentals, "car_code", "rent_start_dttm", "until"), ["car_code", "rent_start_dttm"], "left"
    )
    ended = rentals.where(F.col("rent_end_dttm") > F.col("rent_start_dttm")).withColumn("until", F.col("rent_end_dttm"))
    event = lambda at, n: F.struct(F.col(at).alias("at"), F.lit(n).alias("lasting"))
    changes = (
        ended.unionByName(unended).where(F.col("rent_start_dttm").isNotNull())
        .select("customer_no", "mark", F.explode(F.array(event("rent_start_dttm", 1), event("until", -1))).alias("e"))
        .select("customer_no", "e.at", F.lit(0).alias("is_fine"), "e.lasting", "mark", F.lit(None).cast("decimal(18,2)").alias("cost"), F.lit(None).cast("boolean").alias("is_paid"))
    )
    fines = latest_fines(fine_feed).select("customer_no", F.col("fixed_dttm").alias("at"), F.col("cost").cast("decimal(18,2)").alias("cost"), "is_paid")
    placeable = F.col("customer_no").isNotNull() & F.col("at").isNotNull()
    moments = fines.where(placeable).withColumns({"is_fine": F.lit(1), "lasting": F.lit(0), "mark": F.lit(0).cast("long")})
    swept = running_totals(changes.unionByName(moments), ["customer_no"], "at", "is_fine", ["lasting"], ["mark"]).where("is_fine = 1")
    counted = swept.select("customer_no", "at", "cost", "is_paid", F.col("lasting_upto").alias("n_rentals"), F.col("mark_upto").alias("found"))
    counted = counted.unionByName(fines.where(~placeable).withColumns({"n_rentals": F.lit(0).cast("long"), "found": F.lit(0).cast("long")}))
    # Fines without a single rental match nothing; a hash of their own spreads them over the tasks.
    single = F.col("n_rentals") == 1
    named = rentals.select(F.col("mark").alias("sought"), "rent_code", "car_code", F.lit(True).alias("single"))
    return (
        counted.withColumn("single", single).withColumn("sought", F.when(single, F.col("found")).otherwise(F.xxhash64("customer_no", "at")))
        .join(named, ["sought", "single"], "left")
        .select("customer_no", F.col("at").alias("fixed_dttm"), "cost", "is_paid", "n_rentals", "rent_code", "car_code")
    )


def run_fleet_availability_as_of(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return fleet_availability_as_of(t.car_feed, t.rent_feed, t.service_jobs, t.rent_events)


def run_fine_rental_attribution(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return fine_rental_attribution(t.fine_feed, t.rent_feed)
