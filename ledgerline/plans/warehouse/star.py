"""Kimball star schema of the car-rental business.

Dimensions hold one row per natural key with its latest attributes and a surrogate id that
is a hash of the natural key alone (stable across reloads). The rental fact swaps natural
keys for dimension ids and keeps rentals whose customer or car is unknown. Car open/close
states are a versioned dimension tied to rentals by two bridges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import new_work_dir
from ledgerline.functions.keys import hash_key, ts_text
from ledgerline.functions.numeric import hours_between
from ledgerline.operators.latest import latest_per_key
from ledgerline.plans.warehouse.feeds import (
    car_state_versions,
    known_keys,
    latest_cars,
    latest_customers,
    latest_fines,
    latest_jobs,
    latest_rentals,
)
from ledgerline.sources import versioned
from ledgerline.sources.tables import TableFolder

FEEDS = ("renter_feed", "car_feed", "rent_feed", "rent_events", "service_jobs", "fine_feed")

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

_LATEST_RENT_SQL = """latest_rent AS (
    SELECT * FROM rent_feed
    QUALIFY row_number() OVER (PARTITION BY rent_code ORDER BY load_dttm DESC, source_id DESC,
        customer_no DESC, car_code DESC, rent_cost DESC, rent_start_dttm DESC, rent_end_dttm DESC) = 1
)"""

LOAD_DIM_CUSTOMER_SQL = """
SELECT sha256(length(customer_no)::VARCHAR || ':' || customer_no) AS customer_id,
       customer_no, full_name, passport, licence_num, birth_date, residence
FROM renter_feed
QUALIFY row_number() OVER (PARTITION BY customer_no ORDER BY changed_at DESC, load_dttm DESC, source_id DESC,
    full_name DESC, passport DESC, birth_date DESC, gender DESC, residence DESC, licence_num DESC) = 1"""

LOAD_DIM_LICENCE_SQL = """
SELECT sha256(length(licence_num)::VARCHAR || ':' || licence_num) AS licence_id,
       licence_num, customer_no, licence_category AS category,
       licence_valid_from AS valid_from_dttm, licence_valid_to AS valid_to_dttm
FROM renter_feed WHERE licence_num IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY licence_num ORDER BY changed_at DESC, load_dttm DESC, source_id DESC,
    customer_no DESC, licence_category DESC, licence_valid_from DESC, licence_valid_to DESC) = 1"""

LOAD_DIM_MAINTENANCE_SQL = """
SELECT sha256(length(job_no)::VARCHAR || ':' || job_no) AS maintenance_id,
       job_no, car_code, job_type AS maintenance_type, CAST(start_dttm AS DATE) AS start_date,
       CAST(end_dttm AS DATE) AS end_date, cost
FROM service_jobs
QUALIFY row_number() OVER (PARTITION BY job_no ORDER BY load_dttm DESC, source_id DESC,
    car_code DESC, job_type DESC, start_dttm DESC, end_dttm DESC, cost DESC) = 1"""

LOAD_DIM_FINE_SQL = """
SELECT sha256(length(customer_no)::VARCHAR || ':' || customer_no || '|' || length(epoch_us(fixed_dttm)::VARCHAR)::VARCHAR || ':' || epoch_us(fixed_dttm)::VARCHAR) AS fine_id,
       customer_no, fixed_dttm, fine_reason, place, cost, NOT is_paid AS is_opened, is_paid AS is_closed
FROM fine_feed
QUALIFY row_number() OVER (PARTITION BY customer_no, fixed_dttm ORDER BY load_dttm DESC, is_paid DESC, source_id DESC,
    fine_reason DESC, place DESC, cost DESC) = 1"""

LOAD_DIM_CAR_SQL = """
WITH car AS (
    SELECT * FROM car_feed
    QUALIFY row_number() OVER (PARTITION BY car_code ORDER BY changed_at DESC, load_dttm DESC, source_id DESC,
        car_model DESC, brand DESC, release_year DESC, model_year DESC, cost_per_hour DESC) = 1
),
job AS (
    SELECT car_code, job_no FROM service_jobs
    QUALIFY row_number() OVER (PARTITION BY car_code ORDER BY start_dttm DESC, job_no DESC) = 1
)
SELECT sha256(length(c.car_code)::VARCHAR || ':' || c.car_code) AS car_id, c.car_code, c.brand, c.car_model,
       c.release_year, c.model_year, c.cost_per_hour, j.job_no AS maintenance_no
FROM car c LEFT JOIN job j USING (car_code)"""

LOAD_FCT_RENT_SQL = f"""WITH {_LATEST_RENT_SQL}
SELECT r.rent_code, r.customer_no, r.car_code,
       r.customer_no IN (SELECT customer_no FROM renter_feed) AS customer_found,
       r.car_code IN (SELECT car_code FROM car_feed) AS car_found,
       r.rent_cost AS cost, r.rent_start_dttm AS start_rent_dttm, r.rent_end_dttm AS end_rent_dttm,
       CAST(epoch_us(r.rent_end_dttm) - epoch_us(r.rent_start_dttm) AS DOUBLE) / 3600000000 AS hours
FROM latest_rent r"""

STAR_LOAD_BATCH_SQL = f"""WITH {_LATEST_RENT_SQL}
SELECT sha256(length(r.rent_code)::VARCHAR || ':' || r.rent_code) AS rent_id, r.rent_code,
       CASE WHEN r.customer_no IN (SELECT customer_no FROM renter_feed)
            THEN sha256(length(r.customer_no)::VARCHAR || ':' || r.customer_no) END AS customer_id,
       CASE WHEN r.car_code IN (SELECT car_code FROM car_feed)
            THEN sha256(length(r.car_code)::VARCHAR || ':' || r.car_code) END AS car_id,
       r.customer_no, r.car_code, r.rent_cost AS cost, r.rent_start_dttm AS start_rent_dttm, r.rent_end_dttm AS end_rent_dttm
FROM latest_rent r"""

_VERSIONS_SQL = r"""ev AS (
    SELECT rent_code, lower(regexp_replace(event_kind, '^\s+|\s+$', '', 'g')) AS kind, place, event_dttm, load_dttm, source_id
    FROM rent_events
),
win AS (
    SELECT * FROM ev WHERE kind IN ('open', 'close')
    QUALIFY row_number() OVER (PARTITION BY rent_code, event_dttm ORDER BY load_dttm DESC, source_id DESC, kind DESC, place DESC) = 1
),
marked AS (
    SELECT *, lag(kind) OVER w AS pk, lag(place) OVER w AS pp, row_number() OVER w AS rn
    FROM win WINDOW w AS (PARTITION BY rent_code ORDER BY event_dttm)
),
kept AS (
    SELECT rent_code, kind, place, event_dttm, load_dttm, source_id,
           lead(event_dttm) OVER (PARTITION BY rent_code ORDER BY event_dttm) AS valid_to_dttm
    FROM marked WHERE rn = 1 OR pk IS DISTINCT FROM kind OR pp IS DISTINCT FROM place
)"""

LOAD_CAR_OPEN_CLOSE_VERSIONS_SQL = f"""WITH {_VERSIONS_SQL}
SELECT rent_code, event_dttm AS valid_from_dttm, valid_to_dttm, kind = 'open' AS is_opened, place FROM kept"""

LOAD_RENT_BRIDGES_SQL = f"""WITH {_VERSIONS_SQL}
SELECT DISTINCT rent_code,
       sha256(length(rent_code)::VARCHAR || ':' || rent_code || '|' || length(epoch_us(event_dttm)::VARCHAR)::VARCHAR || ':' || epoch_us(event_dttm)::VARCHAR) AS version_id,
       event_dttm AS version_valid_from, kind = 'open' AS is_opened
FROM kept"""

RENTAL_STAR_FLAT_SQL = f"""WITH {_LATEST_RENT_SQL}, {_VERSIONS_SQL},
cust AS (
    SELECT customer_no, full_name, residence FROM renter_feed
    QUALIFY row_number() OVER (PARTITION BY customer_no ORDER BY changed_at DESC, load_dttm DESC, source_id DESC,
        full_name DESC, passport DESC, birth_date DESC, gender DESC, residence DESC, licence_num DESC) = 1
),
car AS (
    SELECT car_code, brand, car_model FROM car_feed
    QUALIFY row_number() OVER (PARTITION BY car_code ORDER BY changed_at DESC, load_dttm DESC, source_id DESC,
        car_model DESC, brand DESC, release_year DESC, model_year DESC, cost_per_hour DESC) = 1
),
vers AS (SELECT rent_code, count(*) FILTER (WHERE kind = 'open') AS n_open, count(*) FILTER (WHERE kind = 'close') AS n_close
         FROM kept GROUP BY rent_code),
fines AS (SELECT customer_no, count(DISTINCT fixed_dttm) AS n FROM fine_feed GROUP BY customer_no)
SELECT r.rent_code, r.customer_no, c.full_name, c.residence, r.car_code, k.brand, k.car_model,
       r.rent_cost AS cost, r.rent_start_dttm AS start_rent_dttm,
       coalesce(v.n_open, 0) AS n_open_versions, coalesce(v.n_close, 0) AS n_close_versions,
       coalesce(f.n, 0) AS customer_fines
FROM latest_rent r LEFT JOIN cust c USING (customer_no) LEFT JOIN car k USING (car_code)
LEFT JOIN vers v USING (rent_code) LEFT JOIN fines f USING (customer_no)"""

RENTAL_PICKUP_RETURN_SQL = f"""WITH {_VERSIONS_SQL},
ends AS (
    SELECT rent_code, min(event_dttm) FILTER (WHERE kind = 'open') AS pickup, max(event_dttm) AS last,
           coalesce(sum(epoch_us(valid_to_dttm) - epoch_us(event_dttm)) FILTER (WHERE kind = 'open'), 0) / 3600000000.0 AS open_hours
    FROM kept GROUP BY rent_code
)
SELECT r.rent_code, o.event_dttm AS pickup_dttm, o.place AS pickup_place, c.event_dttm AS return_dttm, c.place AS return_place,
       coalesce(e.open_hours, 0) AS open_hours
FROM (SELECT DISTINCT rent_code FROM rent_feed) r LEFT JOIN ends e USING (rent_code)
LEFT JOIN kept o ON o.rent_code = r.rent_code AND o.event_dttm = e.pickup
LEFT JOIN kept c ON c.rent_code = r.rent_code AND c.event_dttm = e.last AND c.kind = 'close'"""

# ---------------------------------------------------------------------------
# Dimensions


def dim_customer(renter_feed: DataFrame) -> DataFrame:
    c = latest_customers(renter_feed)
    return c.select(
        hash_key("customer_no").alias("customer_id"),
        "customer_no", "full_name", "passport", "licence_num", "birth_date", "residence",
    )


def dim_car(car_feed: DataFrame, service_jobs: DataFrame) -> DataFrame:
    """Latest car attributes with the current hourly rate and the latest maintenance job."""
    cars = latest_cars(car_feed)
    jobs = latest_per_key(service_jobs, ["car_code"], ["start_dttm", "job_no"], payload=["job_no"]).select(
        "car_code", F.col("job_no").alias("maintenance_no")
    )
    return cars.join(jobs, "car_code", "left").select(
        hash_key("car_code").alias("car_id"),
        "car_code", "brand", "car_model", "release_year", "model_year", "cost_per_hour", "maintenance_no",
    )


def dim_licence(renter_feed: DataFrame) -> DataFrame:
    """One row per licence number; validity dates are attributes, not a version interval."""
    rows = renter_feed.where(F.col("licence_num").isNotNull())
    payload = ["customer_no", "licence_category", "licence_valid_from", "licence_valid_to"]
    lic = latest_per_key(rows, ["licence_num"], ["changed_at", "load_dttm", "source_id"], payload=payload)
    return lic.select(
        hash_key("licence_num").alias("licence_id"),
        "licence_num", "customer_no",
        F.col("licence_category").alias("category"),
        F.col("licence_valid_from").alias("valid_from_dttm"),
        F.col("licence_valid_to").alias("valid_to_dttm"),
    )


def dim_maintenance(service_jobs: DataFrame) -> DataFrame:
    j = latest_jobs(service_jobs)
    return j.select(
        hash_key("job_no").alias("maintenance_id"),
        "job_no", "car_code",
        F.col("job_type").alias("maintenance_type"),
        F.to_date("start_dttm").alias("start_date"),
        F.to_date("end_dttm").alias("end_date"),
        "cost",
    )


def dim_fine(fine_feed: DataFrame) -> DataFrame:
    f = latest_fines(fine_feed)
    return f.select(
        hash_key(F.col("customer_no"), ts_text("fixed_dttm")).alias("fine_id"),
        "customer_no", "fixed_dttm", "fine_reason", "place", "cost",
        (~F.col("is_paid")).alias("is_opened"),
        F.col("is_paid").alias("is_closed"),
    )


def car_open_close_versions(rent_events: DataFrame) -> DataFrame:
    v = car_state_versions(rent_events)
    return v.select("rent_code", "valid_from_dttm", "valid_to_dttm", (F.col("kind") == "open").alias("is_opened"), "place")


def version_id() -> Column:
    """Id of an open or close version, by which the bridges point at it."""
    return hash_key(F.col("rent_code"), ts_text("valid_from_dttm")).alias("version_id")


def rent_bridges(versions: DataFrame) -> DataFrame:
    """Rental-to-version pairs; ``is_opened`` splits them into the open and the close bridge."""
    return versions.select(
        "rent_code",
        version_id(),
        F.col("valid_from_dttm").alias("version_valid_from"),
        "is_opened",
    ).distinct()


# ---------------------------------------------------------------------------
# Fact


def fct_rent(rent_feed: DataFrame, renter_feed: DataFrame, car_feed: DataFrame) -> DataFrame:
    """One row per rental from its latest delivery, with flags for known customer and car."""
    r = latest_rentals(rent_feed)
    cust = known_keys(renter_feed, "customer_no", "customer_found")
    car = known_keys(car_feed, "car_code", "car_found")
    return r.join(cust, "customer_no", "left").join(car, "car_code", "left").select(
        "rent_code", "customer_no", "car_code",
        F.coalesce("customer_found", F.lit(False)).alias("customer_found"),
        F.coalesce("car_found", F.lit(False)).alias("car_found"),
        F.col("rent_cost").alias("cost"),
        F.col("rent_start_dttm").alias("start_rent_dttm"),
        F.col("rent_end_dttm").alias("end_rent_dttm"),
        hours_between(F.col("rent_start_dttm"), F.col("rent_end_dttm")).alias("hours"),
    )


def star_fact(fact: DataFrame) -> DataFrame:
    """The rental fact with surrogate ids in place of natural keys (NULL when not found)."""
    return fact.select(
        hash_key("rent_code").alias("rent_id"),
        "rent_code",
        F.when(F.col("customer_found"), hash_key("customer_no")).alias("customer_id"),
        F.when(F.col("car_found"), hash_key("car_code")).alias("car_id"),
        "customer_no", "car_code", "cost", "start_rent_dttm", "end_rent_dttm",
    )


def rental_star_flat(
    rent_feed: DataFrame, renter_feed: DataFrame, car_feed: DataFrame, rent_events: DataFrame, fine_feed: DataFrame
) -> DataFrame:
    """The fact flattened through customer and car; to-many branches are counted first.

    Versions and fines are aggregated to one row per rental and per customer before they are
    joined, so every join is many-to-one and no rental is repeated.
    """
    r = latest_rentals(rent_feed)
    cust = latest_customers(renter_feed).select("customer_no", "full_name", "residence")
    car = latest_cars(car_feed).select("car_code", "brand", "car_model")
    vers = car_state_versions(rent_events).groupBy("rent_code").agg(
        F.count_if(F.col("kind") == "open").alias("n_open_versions"),
        F.count_if(F.col("kind") == "close").alias("n_close_versions"),
    )
    fines = fine_feed.select("customer_no", "fixed_dttm").distinct().groupBy("customer_no").agg(
        F.count(F.lit(1)).alias("customer_fines")
    )
    return (
        r.join(cust, "customer_no", "left")
        .join(car, "car_code", "left")
        .join(vers, "rent_code", "left")
        .join(fines, "customer_no", "left")
        .select(
            "rent_code", "customer_no", "full_name", "residence", "car_code", "brand", "car_model",
            F.col("rent_cost").alias("cost"),
            F.col("rent_start_dttm").alias("start_rent_dttm"),
            F.coalesce("n_open_versions", F.lit(0)).cast("long").alias("n_open_versions"),
            F.coalesce("n_close_versions", F.lit(0)).cast("long").alias("n_close_versions"),
            F.coalesce("customer_fines", F.lit(0)).cast("long").alias("customer_fines"),
        )
    )


# ---------------------------------------------------------------------------
# Batch load


def build_star(feeds: dict[str, DataFrame], versions: DataFrame | None = None) -> dict[str, DataFrame]:
    """All star tables from the accumulated feeds; ``versions`` are the cars' open and close versions, if at hand."""
    versions = car_open_close_versions(feeds["rent_events"]) if versions is None else versions
    bridges = rent_bridges(versions)
    fact = fct_rent(feeds["rent_feed"], feeds["renter_feed"], feeds["car_feed"])
    return {
        "dim_customer": dim_customer(feeds["renter_feed"]),
        "dim_car": dim_car(feeds["car_feed"], feeds["service_jobs"]),
        "dim_licence": dim_licence(feeds["renter_feed"]),
        "dim_maintenance": dim_maintenance(feeds["service_jobs"]),
        "dim_fine": dim_fine(feeds["fine_feed"]),
        "dim_car_open": versions.where(F.col("is_opened")).select(version_id(), "*"),
        "dim_car_close": versions.where(~F.col("is_opened")).select(version_id(), "*"),
        "rent_car_open": bridges.where(F.col("is_opened")),
        "rent_car_close": bridges.where(~F.col("is_opened")),
        "fct_rent": star_fact(fact),
    }


STAR_TABLES = (
    "dim_customer dim_car dim_licence dim_maintenance dim_fine dim_car_open dim_car_close rent_car_open rent_car_close fct_rent"
).split()


def rental_pickup_return(rentals: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Where and when each rental's car was picked up and returned.

    ``tables`` has the star's open and close dimensions and both bridges. The pick-up is a rental's earliest
    open version; the return is its last version, if that one is a close version.
    """

    def versions(kind: str) -> DataFrame:
        bridge = tables[f"rent_car_{kind}"].select("rent_code", "version_id")
        found = tables[f"dim_car_{kind}"].select("version_id", F.col("valid_from_dttm").alias("at"), "valid_to_dttm", "place", "is_opened")
        return bridge.join(found, "version_id")

    hours = F.when(F.col("is_opened"), hours_between(F.col("at"), F.col("valid_to_dttm")))
    ends = versions("open").unionByName(versions("close")).groupBy("rent_code").agg(
        F.min(F.when(F.col("is_opened"), F.struct("at", "place"))).alias("first"),
        F.max(F.struct("at", "is_opened", "place")).alias("last"),
        F.sum(hours).alias("open_hours"),
    )
    returned = lambda c: F.when(~F.col("last.is_opened"), F.col(f"last.{c}"))
    return rentals.select("rent_code").distinct().join(ends, "rent_code", "left").select(
        "rent_code", F.col("first.at").alias("pickup_dttm"), F.col("first.place").alias("pickup_place"),
        returned("at").alias("return_dttm"), returned("place").alias("return_place"), F.coalesce("open_hours", F.lit(0.0)).alias("open_hours"),
    )


def accumulate(spark: SparkSession, root: str, batch: dict[str, DataFrame], names=FEEDS, repeats: bool = True) -> dict[str, DataFrame]:
    """The committed staging feeds of ``root`` with ``batch`` added, exact repeats removed.

    Without ``repeats`` no row of ``batch`` occurs twice in it, so a first batch is taken as it is.
    """
    out = {}
    for name in names:
        prior = versioned.read_current(spark, root, f"stage_{name}")
        rows = batch[name] if prior is None else prior.unionByName(batch[name])
        out[name] = rows if prior is None and not repeats else rows.distinct()
    return out


def load_star(spark: SparkSession, root: str, batch: dict[str, DataFrame], batch_id: str | None = None) -> str:
    """Load one batch of raw feeds into the star kept under ``root``; returns the new version.

    The raw feeds are kept as staging tables beside the model, and every table is rebuilt
    from them, so loading the same batch twice changes nothing and late rows land where they
    belong. The new state is written beside the old and committed as a whole, so a table is never
    overwritten while it is being read and a stopped load leaves the last committed state intact.
    Starting it again with the same ``batch_id`` skips the tables it already completed. The open and close
    versions are cached while the four tables made from them are written.
    """
    version = versioned.next_version(spark, root, batch_id)
    stage = accumulate(spark, root, batch)
    versioned.write_states({f"stage_{name}": df for name, df in stage.items()}, root, version)
    written = {n: spark.read.parquet(versioned.state_path(root, version, f"stage_{n}")) for n in FEEDS}
    versions = car_open_close_versions(written["rent_events"]).persist()
    try:
        versioned.write_states(build_star(written, versions), root, version)
    finally:
        versions.unpersist()
    versioned.commit(spark, root, version)
    return version


# ---------------------------------------------------------------------------
# Entry points


def _feeds(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    t = TableFolder(spark, folder)
    return {n: t.read(n) for n in FEEDS}


def run_load_dim_customer(spark, folder):
    return dim_customer(TableFolder(spark, folder).renter_feed)


def run_load_dim_car(spark, folder):
    t = TableFolder(spark, folder)
    return dim_car(t.car_feed, t.service_jobs)


def run_load_dim_licence(spark, folder):
    return dim_licence(TableFolder(spark, folder).renter_feed)


def run_load_dim_maintenance(spark, folder):
    return dim_maintenance(TableFolder(spark, folder).service_jobs)


def run_load_dim_fine(spark, folder):
    return dim_fine(TableFolder(spark, folder).fine_feed)


def run_load_fct_rent(spark, folder):
    t = TableFolder(spark, folder)
    return fct_rent(t.rent_feed, t.renter_feed, t.car_feed)


def run_load_car_open_close_versions(spark, folder):
    return car_open_close_versions(TableFolder(spark, folder).rent_events)


def run_load_rent_bridges(spark, folder):
    return rent_bridges(car_open_close_versions(TableFolder(spark, folder).rent_events))


def run_rental_star_flat(spark, folder):
    t = TableFolder(spark, folder)
    return rental_star_flat(t.rent_feed, t.renter_feed, t.car_feed, t.rent_events, t.fine_feed)


def run_star_load_batch(spark, folder):
    root = new_work_dir(spark, "star")
    version = load_star(spark, root, _feeds(spark, folder))
    return spark.read.parquet(versioned.state_path(root, version, "fct_rent"))


def run_rental_pickup_return(spark, folder):
    """Load the events into a star and read the result through its bridges."""
    t, root = TableFolder(spark, folder), new_work_dir(spark, "pickup-star")
    versions = build_star(_feeds(spark, folder))
    names = ("dim_car_open", "dim_car_close", "rent_car_open", "rent_car_close")
    version = versioned.next_version(spark, root)
    versioned.write_states({n: versions[n] for n in names}, root, version)
    versioned.commit(spark, root, version)
    return rental_pickup_return(t.rent_feed, {n: versioned.read_current(spark, root, n) for n in names})
