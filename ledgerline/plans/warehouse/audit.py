"""Audits of the car-rental feeds as they enter the warehouse models.

``audit_model`` counts key, reference, cardinality and interval violations, one row per
rule, zero when clean. ``rent_feed_validate`` flags every delivered rental row and
quarantines those that cannot enter the fact as they are. ``customer_identity_resolution``
groups customer numbers that share a passport or a licence, directly or through others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import new_work_dir
from ledgerline.operators.graph import connected_components
from ledgerline.plans.warehouse.feeds import known_keys, latest_rentals
from ledgerline.sources.tables import TableFolder

AUDIT_MODEL_SQL = """WITH rentals AS (
    SELECT * FROM rent_feed
    QUALIFY row_number() OVER (PARTITION BY rent_code ORDER BY load_dttm DESC, source_id DESC,
        customer_no DESC, car_code DESC, rent_cost DESC, rent_start_dttm DESC, rent_end_dttm DESC) = 1
)
SELECT 'rent_without_customer' AS rule, 'rent_feed' AS table_name,
       (SELECT count(*) FROM rentals WHERE customer_no NOT IN (SELECT customer_no FROM renter_feed)) AS violations
UNION ALL SELECT 'rent_without_car', 'rent_feed',
       (SELECT count(*) FROM rentals WHERE car_code NOT IN (SELECT car_code FROM car_feed))
UNION ALL SELECT 'rent_many_cars', 'rent_feed',
       (SELECT count(*) FROM (SELECT rent_code FROM rent_feed GROUP BY rent_code HAVING count(DISTINCT car_code) > 1))
UNION ALL SELECT 'rent_many_customers', 'rent_feed',
       (SELECT count(*) FROM (SELECT rent_code FROM rent_feed GROUP BY rent_code HAVING count(DISTINCT customer_no) > 1))
UNION ALL SELECT 'job_without_car', 'service_jobs',
       (SELECT count(DISTINCT job_no) FROM service_jobs WHERE car_code NOT IN (SELECT car_code FROM car_feed))
UNION ALL SELECT 'fine_without_customer', 'fine_feed',
       (SELECT count(*) FROM (SELECT DISTINCT customer_no, fixed_dttm FROM fine_feed
                              WHERE customer_no NOT IN (SELECT customer_no FROM renter_feed)))
UNION ALL SELECT 'conflicting_versions', 'renter_feed',
       (SELECT count(*) FROM (
           SELECT customer_no, changed_at FROM (
               SELECT DISTINCT customer_no, full_name, passport, birth_date, gender, residence, licence_num, licence_category,
                      licence_valid_from, licence_valid_to, isactive, changed_at FROM renter_feed)
           GROUP BY customer_no, changed_at HAVING count(*) > 1))
UNION ALL SELECT 'rent_end_before_start', 'rent_feed',
       (SELECT count(*) FROM rentals WHERE rent_end_dttm < rent_start_dttm)
UNION ALL SELECT 'shared_passport', 'renter_feed',
       (SELECT count(*) FROM (SELECT passport FROM renter_feed WHERE passport IS NOT NULL
                              GROUP BY passport HAVING count(DISTINCT customer_no) >= 2))"""

CUSTOMER_IDENTITY_RESOLUTION_SQL = """WITH RECURSIVE docs AS (
    SELECT DISTINCT customer_no, 'passport' AS kind, passport AS doc FROM renter_feed WHERE passport IS NOT NULL
    UNION SELECT DISTINCT customer_no, 'licence', licence_num FROM renter_feed WHERE licence_num IS NOT NULL
),
linked AS (
    SELECT DISTINCT a.customer_no AS x, b.customer_no AS y FROM docs a JOIN docs b USING (kind, doc)
    UNION SELECT DISTINCT customer_no, customer_no FROM renter_feed
),
reach(x, y) AS (SELECT x, y FROM linked UNION SELECT r.x, l.y FROM reach r JOIN linked l ON r.y = l.x),
comp AS (SELECT x AS customer_no, min(y) AS person_id FROM reach GROUP BY x)
SELECT customer_no, person_id, count(*) OVER (PARTITION BY person_id) AS group_size FROM comp"""

RENT_FEED_VALIDATE_SQL = """
SELECT r.rent_code, r.customer_no, r.car_code, r.load_dttm,
       coalesce(r.rent_end_dttm < r.rent_start_dttm, false) AS end_before_start,
       r.rent_cost IS NULL AS missing_cost,
       r.customer_no NOT IN (SELECT customer_no FROM renter_feed) AS unknown_customer,
       r.car_code NOT IN (SELECT car_code FROM car_feed) AS unknown_car,
       coalesce(r.rent_end_dttm < r.rent_start_dttm, false) OR r.rent_cost IS NULL AS quarantined
FROM rent_feed r"""


def _rule(rule: str, table: str, df: DataFrame) -> DataFrame:
    return df.agg(F.lit(rule).alias("rule"), F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("violations"))


def audit_model(renter_feed: DataFrame, car_feed: DataFrame, rent_feed: DataFrame, service_jobs: DataFrame, fine_feed: DataFrame) -> DataFrame:
    """One row per rule with its violation count; every rule is always present."""
    customers = known_keys(renter_feed, "customer_no", "_known")
    cars = known_keys(car_feed, "car_code", "_known")
    rentals = latest_rentals(rent_feed)
    per_rent = rent_feed.groupBy("rent_code").agg(
        F.countDistinct("car_code").alias("_cars"), F.countDistinct("customer_no").alias("_customers")
    )
    attributes = [c for c in renter_feed.columns if c not in ("load_dttm", "source_id")]
    conflicting = (
        renter_feed.select(*attributes).distinct().groupBy("customer_no", "changed_at").agg(F.count(F.lit(1)).alias("_n"))
    )
    passports = (
        renter_feed.where(F.col("passport").isNotNull())
        .groupBy("passport")
        .agg(F.countDistinct("customer_no").alias("_holders"))
    )
    rules = [
        _rule("rent_without_customer", "rent_feed", rentals.join(customers, "customer_no", "left_anti")),
        _rule("rent_without_car", "rent_feed", rentals.join(cars, "car_code", "left_anti")),
        _rule("rent_many_cars", "rent_feed", per_rent.where(F.col("_cars") > 1)),
        _rule("rent_many_customers", "rent_feed", per_rent.where(F.col("_customers") > 1)),
        _rule(
            "job_without_car",
            "service_jobs",
            service_jobs.join(cars, "car_code", "left_anti").select("job_no").distinct(),
        ),
        _rule(
            "fine_without_customer",
            "fine_feed",
            fine_feed.join(customers, "customer_no", "left_anti").select("customer_no", "fixed_dttm").distinct(),
        ),
        _rule("conflicting_versions", "renter_feed", conflicting.where(F.col("_n") > 1)),
        _rule("rent_end_before_start", "rent_feed", rentals.where(F.col("rent_end_dttm") < F.col("rent_start_dttm"))),
        _rule("shared_passport", "renter_feed", passports.where(F.col("_holders") >= 2)),
    ]
    return reduce(DataFrame.unionByName, rules)


def validate_rent_feed(rent_feed: DataFrame, renter_feed: DataFrame, car_feed: DataFrame) -> DataFrame:
    """Every delivered rental row with its flags; unknown references alone do not quarantine."""
    customers = known_keys(renter_feed, "customer_no", "_cust")
    cars = known_keys(car_feed, "car_code", "_car")
    end_before_start = F.coalesce(F.col("rent_end_dttm") < F.col("rent_start_dttm"), F.lit(False))
    missing_cost = F.col("rent_cost").isNull()
    return (
        rent_feed.join(customers, "customer_no", "left")
        .join(cars, "car_code", "left")
        .select(
            "rent_code", "customer_no", "car_code", "load_dttm",
            end_before_start.alias("end_before_start"),
            missing_cost.alias("missing_cost"),
            F.col("_cust").isNull().alias("unknown_customer"),
            F.col("_car").isNull().alias("unknown_car"),
            (end_before_start | missing_cost).alias("quarantined"),
            "rent_cost", "rent_start_dttm", "rent_end_dttm", "source_id",
        )
    )


def stage_rent_feed(rent_feed: DataFrame, renter_feed: DataFrame, car_feed: DataFrame, staging: str, quarantine: str) -> None:
    """Write accepted rental rows to ``staging`` and quarantined rows with their flags to ``quarantine``."""
    checked = validate_rent_feed(rent_feed, renter_feed, car_feed)
    checked.where(~F.col("quarantined")).write.mode("overwrite").parquet(staging)
    checked.where(F.col("quarantined")).write.mode("overwrite").parquet(quarantine)


def customer_identity_resolution(renter_feed: DataFrame) -> DataFrame:
    """Customer numbers grouped into persons by shared passports or licence numbers.

    Each shared document links its holders to the document's least holder (a star, not
    all pairs), and connected components merge the stars transitively.
    """
    def star_edges(doc: str) -> DataFrame:
        holders = renter_feed.where(F.col(doc).isNotNull()).select(F.col(doc).alias("doc"), "customer_no").distinct()
        hub = holders.groupBy("doc").agg(F.min("customer_no").alias("hub"))
        return holders.join(hub, "doc", "inner").select(F.col("customer_no").alias("src"), F.col("hub").alias("dst"))

    customers = renter_feed.select("customer_no").distinct()
    edges = (
        star_edges("passport")
        .unionByName(star_edges("licence_num"))
        .unionByName(customers.select(F.col("customer_no").alias("src"), F.col("customer_no").alias("dst")))
    )
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component", "inner").select(
        F.col("node").alias("customer_no"), F.col("component").alias("person_id"), "group_size"
    )


def run_audit_model(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    findings = audit_model(t.renter_feed, t.car_feed, t.rent_feed, t.service_jobs, t.fine_feed)
    path = f"{new_work_dir(spark, 'audit')}/findings"
    findings.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_rent_feed_validate(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    root = new_work_dir(spark, "rent_validate")
    stage_rent_feed(t.rent_feed, t.renter_feed, t.car_feed, f"{root}/staging", f"{root}/quarantine")
    cols = ["rent_code", "customer_no", "car_code", "load_dttm", "end_before_start", "missing_cost", "unknown_customer", "unknown_car", "quarantined"]
    return spark.read.parquet(f"{root}/staging").select(cols).unionByName(spark.read.parquet(f"{root}/quarantine").select(cols))


def run_customer_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    return customer_identity_resolution(TableFolder(spark, folder).renter_feed)
