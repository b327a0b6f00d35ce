"""Data Vault of the car-rental business: hubs, links, satellites.

Hubs hold every business key with its first arrival (least ``load_dttm`` and that row's
``source_id``); links hold every pair of keys seen together; satellites hold descriptive
attributes, either one current row per key or versioned with half-open validity intervals.
``load_dttm`` and ``source_id`` always come from the feeds, never from the clock. All
loaders are deterministic functions of the accumulated feeds, so a reload, or two batches
loaded one after the other, give the same tables as one load of their union.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import new_work_dir
from ledgerline.functions.keys import hash_key, ts_text
from ledgerline.operators.asof import lookup_as_of
from ledgerline.operators.history import current_with_run_start, validity_intervals
from ledgerline.operators.latest import first_arrival
from ledgerline.plans.warehouse.feeds import car_events, latest_cars, latest_fines
from ledgerline.plans.warehouse.star import FEEDS, accumulate
from ledgerline.sources import versioned
from ledgerline.sources.tables import TableFolder

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)


def _sk(col: str) -> str:
    return f"sha256(length({col})::VARCHAR || ':' || {col})"


def _first_arrival_sql(key: str, union_sql: str) -> str:
    return f"""arrivals AS ({union_sql}),
first AS (SELECT {key}, arg_min(load_dttm, struct_pack(l := load_dttm, s := source_id)) AS load_dttm,
                 arg_min(source_id, struct_pack(l := load_dttm, s := source_id)) AS source_id
          FROM arrivals WHERE {key} IS NOT NULL GROUP BY {key})"""


LOAD_HUB_CUSTOMER_SQL = f"""WITH {_first_arrival_sql("customer_no",
    "SELECT customer_no, load_dttm, source_id FROM renter_feed UNION ALL SELECT customer_no, load_dttm, source_id FROM rent_feed "
    "UNION ALL SELECT customer_no, load_dttm, source_id FROM fine_feed")}
SELECT {_sk("customer_no")} AS customer_sk, customer_no, load_dttm, source_id,
       customer_no IN (SELECT customer_no FROM renter_feed) AS in_customer_feed
FROM first"""

LOAD_HUB_CAR_SQL = f"""WITH {_first_arrival_sql("car_code",
    "SELECT car_code, load_dttm, source_id FROM car_feed UNION ALL SELECT car_code, load_dttm, source_id FROM rent_feed "
    "UNION ALL SELECT car_code, load_dttm, source_id FROM service_jobs")},
model AS (
    SELECT car_code, car_model FROM car_feed
    QUALIFY row_number() OVER (PARTITION BY car_code ORDER BY changed_at DESC, load_dttm DESC, source_id DESC,
        car_model DESC, brand DESC, release_year DESC, model_year DESC, cost_per_hour DESC) = 1
)
SELECT {_sk("f.car_code")} AS car_sk, f.car_code, m.car_model, f.load_dttm, f.source_id
FROM first f LEFT JOIN model m USING (car_code)"""

LOAD_HUB_RENT_SQL = f"""WITH {_first_arrival_sql("rent_code",
    "SELECT rent_code, load_dttm, source_id FROM rent_feed UNION ALL SELECT rent_code, load_dttm, source_id FROM rent_events")}
SELECT {_sk("rent_code")} AS rent_sk, rent_code, load_dttm, source_id FROM first"""

LOAD_HUB_LICENCE_SQL = f"""WITH {_first_arrival_sql("licence_num", "SELECT licence_num, load_dttm, source_id FROM renter_feed")}
SELECT {_sk("licence_num")} AS licence_sk, licence_num, load_dttm, source_id FROM first"""

LOAD_HUB_MAINTENANCE_SQL = f"""WITH {_first_arrival_sql("job_no", "SELECT job_no, load_dttm, source_id FROM service_jobs")}
SELECT {_sk("job_no")} AS maintenance_sk, job_no, load_dttm, source_id FROM first"""


def _link_sql(a: str, b: str, a_sk: str, b_sk: str, table: str, where: str = "TRUE") -> str:
    return f"""WITH pairs AS (
    SELECT {a}, {b},
           min(struct_pack(l := load_dttm, s := source_id)) AS f
    FROM {table} WHERE {a} IS NOT NULL AND {b} IS NOT NULL AND {where} GROUP BY {a}, {b}
)
SELECT sha256(length({a})::VARCHAR || ':' || {a} || '|' || length({b})::VARCHAR || ':' || {b}) AS link_sk,
       {_sk(a)} AS {a_sk}, {_sk(b)} AS {b_sk}, {a}, {b}, f.l AS load_dttm, f.s AS source_id
FROM pairs"""


LOAD_LINK_RENT_CAR_SQL = _link_sql("rent_code", "car_code", "rent_sk", "car_sk", "rent_feed")
LOAD_LINK_RENT_CUSTOMER_SQL = _link_sql("rent_code", "customer_no", "rent_sk", "customer_sk", "rent_feed")
LOAD_LINK_CUSTOMER_LICENCE_SQL = _link_sql("customer_no", "licence_num", "customer_sk", "licence_sk", "renter_feed")
LOAD_LINK_MAINTENANCE_CAR_SQL = _link_sql("job_no", "car_code", "maintenance_sk", "car_sk", "service_jobs")

LOAD_SAT_CUSTOMER_FINE_SQL = f"""
SELECT {_sk("customer_no")} AS customer_sk, customer_no, fixed_dttm, fine_reason, place, is_paid, cost, load_dttm, source_id
FROM fine_feed
QUALIFY row_number() OVER (PARTITION BY customer_no, fixed_dttm ORDER BY load_dttm DESC, is_paid DESC, source_id DESC,
    fine_reason DESC, place DESC, cost DESC) = 1"""


def _versions_sql(table: str, key: str, ts: str, values: list[str], sk: str, select_values: str) -> str:
    vals_desc = ", ".join(f"{v} DESC" for v in values)
    changed = " OR ".join(f"lag({v}) OVER w IS DISTINCT FROM {v}" for v in values)
    return f"""WITH win AS (
    SELECT * FROM {table}
    QUALIFY row_number() OVER (PARTITION BY {key}, {ts} ORDER BY load_dttm DESC, source_id DESC, {vals_desc}) = 1
),
marked AS (
    SELECT *, row_number() OVER w AS rn, ({changed}) AS changed FROM win WINDOW w AS (PARTITION BY {key} ORDER BY {ts})
),
kept AS (SELECT * FROM marked WHERE rn = 1 OR changed)
SELECT {_sk(key)} AS {sk}, {key}, {select_values}, {ts} AS valid_from_dttm,
       lead({ts}) OVER (PARTITION BY {key} ORDER BY {ts}) AS valid_to_dttm, load_dttm, source_id
FROM kept"""


LOAD_SAT_CAR_COST_SQL = _versions_sql("car_feed", "car_code", "changed_at", ["cost_per_hour"], "car_sk", "cost_per_hour")
LOAD_SAT_CUSTOMER_ISACTIVE_SQL = _versions_sql(
    "renter_feed", "customer_no", "changed_at", ["isactive"], "customer_sk", "isactive"
)
LOAD_SAT_RENT_IS_CAR_OPENED_SQL = _versions_sql(
    r"(SELECT rent_code, lower(regexp_replace(event_kind, '^\s+|\s+$', '', 'g')) AS kind, place, event_dttm, load_dttm, source_id "
    "FROM rent_events WHERE lower(regexp_replace(event_kind, '^\\s+|\\s+$', '', 'g')) IN ('open', 'close'))",
    "rent_code", "event_dttm", ["kind", "place"], "rent_sk", "kind AS opened_or_closed, place",
)


def _current_sql(table: str, key: str, order: list[str], values: list[str], sk: str, select_values: str, where: str = "TRUE") -> str:
    order_desc = ", ".join(f"{o} DESC" for o in order)
    vals_desc_nl = ", ".join(f"{v} DESC NULLS LAST" for v in values)
    same = " AND ".join(f"r.{v} IS NOT DISTINCT FROM c.{v}" for v in values)
    vals_first = ", ".join(f"r.{v} ASC NULLS FIRST" for v in values)
    ord_expr = f"row_number() OVER (PARTITION BY r.{key} ORDER BY " + ", ".join(f"r.{o}" for o in order) + f", {vals_first})"
    return f"""WITH rows AS (SELECT DISTINCT * FROM {table} WHERE {where}),
cur AS (
    SELECT * FROM rows
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_desc}, {vals_desc_nl}) = 1
),
tagged AS (SELECT r.*, {ord_expr} AS ord, ({same}) AS same FROM rows r JOIN cur c USING ({key})),
diff AS (SELECT {key}, max(ord) AS d FROM tagged WHERE NOT same GROUP BY {key}),
run AS (
    SELECT t.* FROM tagged t LEFT JOIN diff USING ({key}) WHERE diff.d IS NULL OR t.ord > diff.d
    QUALIFY row_number() OVER (PARTITION BY t.{key} ORDER BY t.ord) = 1
)
SELECT {_sk("c." + key)} AS {sk}, c.{key}, {select_values}, run.load_dttm, run.source_id
FROM cur c JOIN run USING ({key})"""


LOAD_SAT_CAR_INFO_SQL = _current_sql(
    "car_feed", "car_code", ["changed_at", "load_dttm", "source_id"], ["brand", "release_year", "model_year"],
    "car_sk", "c.brand, c.release_year, c.model_year",
)
LOAD_SAT_CUSTOMER_INFO_SQL = _current_sql(
    "renter_feed", "customer_no", ["changed_at", "load_dttm", "source_id"], ["passport", "birth_date", "gender", "residence"],
    "customer_sk", "c.passport, c.birth_date, c.gender, c.residence",
)
LOAD_SAT_RENT_INFO_SQL = _current_sql(
    "rent_feed", "rent_code", ["load_dttm", "source_id"], ["rent_cost", "rent_start_dttm", "rent_end_dttm"],
    "rent_sk", "c.rent_cost, c.rent_start_dttm, c.rent_end_dttm",
)
LOAD_SAT_LICENCE_INFO_SQL = _current_sql(
    "renter_feed", "licence_num", ["changed_at", "load_dttm", "source_id"],
    ["licence_category", "licence_valid_from", "licence_valid_to"], "licence_sk",
    "c.licence_category AS category, c.licence_valid_from AS valid_from_dttm, c.licence_valid_to AS valid_to_dttm",
    where="licence_num IS NOT NULL",
)
LOAD_SAT_MAINTENANCE_INFO_SQL = _current_sql(
    "service_jobs", "job_no", ["load_dttm", "source_id"], ["start_dttm", "end_dttm", "cost"],
    "maintenance_sk", "c.start_dttm, c.end_dttm, c.cost",
)

VAULT_LOAD_BATCH_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})"
    for name, sql in [
        ("h_customer", LOAD_HUB_CUSTOMER_SQL), ("h_car", LOAD_HUB_CAR_SQL), ("h_rent", LOAD_HUB_RENT_SQL),
        ("h_licence", LOAD_HUB_LICENCE_SQL), ("h_maintenance", LOAD_HUB_MAINTENANCE_SQL),
        ("l_rent_car", LOAD_LINK_RENT_CAR_SQL), ("l_rent_customer", LOAD_LINK_RENT_CUSTOMER_SQL),
        ("l_customer_licence", LOAD_LINK_CUSTOMER_LICENCE_SQL), ("l_maintenance_car", LOAD_LINK_MAINTENANCE_CAR_SQL),
        ("s_car_info", LOAD_SAT_CAR_INFO_SQL), ("s_customer_info", LOAD_SAT_CUSTOMER_INFO_SQL),
        ("s_rent_info", LOAD_SAT_RENT_INFO_SQL), ("s_licence_info", LOAD_SAT_LICENCE_INFO_SQL),
        ("s_maintenance_info", LOAD_SAT_MAINTENANCE_INFO_SQL), ("s_car_cost", LOAD_SAT_CAR_COST_SQL),
        ("s_customer_isactive", LOAD_SAT_CUSTOMER_ISACTIVE_SQL), ("s_rent_is_car_opened", LOAD_SAT_RENT_IS_CAR_OPENED_SQL),
        ("s_customer_fine", LOAD_SAT_CUSTOMER_FINE_SQL),
    ]
)

VAULT_TO_STAR_SQL = f"""WITH info AS ({LOAD_SAT_RENT_INFO_SQL}),
cost AS ({LOAD_SAT_CAR_COST_SQL}),
cust AS (SELECT rent_code, min(customer_no) AS customer_no FROM rent_feed GROUP BY rent_code),
car AS (SELECT rent_code, min(car_code) AS car_code FROM rent_feed GROUP BY rent_code)
SELECT i.rent_code, cu.customer_no, ca.car_code, i.rent_cost, i.rent_start_dttm, i.rent_end_dttm,
       (SELECT any_value(c.cost_per_hour) FROM cost c WHERE c.car_code = ca.car_code AND c.valid_from_dttm <= i.rent_start_dttm
          AND (c.valid_to_dttm IS NULL OR i.rent_start_dttm < c.valid_to_dttm)) AS rate_at_start
FROM info i LEFT JOIN cust cu USING (rent_code) LEFT JOIN car ca USING (rent_code)"""

# ---------------------------------------------------------------------------
# Hubs


def _arrivals(*parts: tuple[DataFrame, str]) -> DataFrame:
    frames = [df.select(F.col(col).alias("key"), "load_dttm", "source_id") for df, col in parts]
    return reduce(DataFrame.unionByName, frames)


def load_hub(arrivals: DataFrame, business_key: str, sk: str) -> DataFrame:
    """Every distinct business key with its first arrival and hash key."""
    first = first_arrival(arrivals, ["key"])
    return first.select(hash_key("key").alias(sk), F.col("key").alias(business_key), "load_dttm", "source_id")


def hub_customer(renter_feed: DataFrame, rent_feed: DataFrame, fine_feed: DataFrame) -> DataFrame:
    hub = load_hub(
        _arrivals((renter_feed, "customer_no"), (rent_feed, "customer_no"), (fine_feed, "customer_no")),
        "customer_no", "customer_sk",
    )
    known = renter_feed.select("customer_no").distinct().withColumn("in_customer_feed", F.lit(True))
    return hub.join(known, "customer_no", "left").select(
        "customer_sk", "customer_no", "load_dttm", "source_id",
        F.coalesce("in_customer_feed", F.lit(False)).alias("in_customer_feed"),
    )


def hub_car(car_feed: DataFrame, rent_feed: DataFrame, service_jobs: DataFrame) -> DataFrame:
    hub = load_hub(_arrivals((car_feed, "car_code"), (rent_feed, "car_code"), (service_jobs, "car_code")), "car_code", "car_sk")
    model = latest_cars(car_feed).select("car_code", "car_model")
    return hub.join(model, "car_code", "left").select("car_sk", "car_code", "car_model", "load_dttm", "source_id")


def hub_rent(rent_feed: DataFrame, rent_events: DataFrame) -> DataFrame:
    return load_hub(_arrivals((rent_feed, "rent_code"), (rent_events, "rent_code")), "rent_code", "rent_sk")


def hub_licence(renter_feed: DataFrame) -> DataFrame:
    return load_hub(_arrivals((renter_feed, "licence_num")), "licence_num", "licence_sk")


def hub_maintenance(service_jobs: DataFrame) -> DataFrame:
    return load_hub(_arrivals((service_jobs, "job_no")), "job_no", "maintenance_sk")


# ---------------------------------------------------------------------------
# Links


def load_link(src: DataFrame, a: str, b: str, a_sk: str, b_sk: str) -> DataFrame:
    """Every distinct pair of business keys with its first arrival and hash keys."""
    first = first_arrival(src.select(a, b, "load_dttm", "source_id"), [a, b])
    return first.select(
        hash_key(a, b).alias("link_sk"), hash_key(a).alias(a_sk), hash_key(b).alias(b_sk), a, b, "load_dttm", "source_id"
    )


def link_rent_car(rent_feed: DataFrame) -> DataFrame:
    return load_link(rent_feed, "rent_code", "car_code", "rent_sk", "car_sk")


def link_rent_customer(rent_feed: DataFrame) -> DataFrame:
    return load_link(rent_feed, "rent_code", "customer_no", "rent_sk", "customer_sk")


def link_customer_licence(renter_feed: DataFrame) -> DataFrame:
    return load_link(renter_feed, "customer_no", "licence_num", "customer_sk", "licence_sk")


def link_maintenance_car(service_jobs: DataFrame) -> DataFrame:
    return load_link(service_jobs, "job_no", "car_code", "maintenance_sk", "car_sk")


# ---------------------------------------------------------------------------
# Satellites


def sat_car_info(car_feed: DataFrame) -> DataFrame:
    cur = current_with_run_start(car_feed, ["car_code"], ["changed_at", "load_dttm", "source_id"], ["brand", "release_year", "model_year"])
    return cur.select(hash_key("car_code").alias("car_sk"), "car_code", "brand", "release_year", "model_year", "load_dttm", "source_id")


def sat_customer_info(renter_feed: DataFrame) -> DataFrame:
    cur = current_with_run_start(
        renter_feed, ["customer_no"], ["changed_at", "load_dttm", "source_id"], ["passport", "birth_date", "gender", "residence"]
    )
    return cur.select(
        hash_key("customer_no").alias("customer_sk"), "customer_no", "passport", "birth_date", "gender", "residence", "load_dttm", "source_id"
    )


def sat_rent_info(rent_feed: DataFrame) -> DataFrame:
    cur = current_with_run_start(rent_feed, ["rent_code"], ["load_dttm", "source_id"], ["rent_cost", "rent_start_dttm", "rent_end_dttm"])
    return cur.select(
        hash_key("rent_code").alias("rent_sk"), "rent_code", "rent_cost", "rent_start_dttm", "rent_end_dttm", "load_dttm", "source_id"
    )


def sat_licence_info(renter_feed: DataFrame) -> DataFrame:
    rows = renter_feed.where(F.col("licence_num").isNotNull())
    cur = current_with_run_start(
        rows, ["licence_num"], ["changed_at", "load_dttm", "source_id"], ["licence_category", "licence_valid_from", "licence_valid_to"]
    )
    return cur.select(
        hash_key("licence_num").alias("licence_sk"),
        "licence_num",
        F.col("licence_category").alias("category"),
        F.col("licence_valid_from").alias("valid_from_dttm"),
        F.col("licence_valid_to").alias("valid_to_dttm"),
        "load_dttm",
        "source_id",
    )


def sat_maintenance_info(service_jobs: DataFrame) -> DataFrame:
    cur = current_with_run_start(service_jobs, ["job_no"], ["load_dttm", "source_id"], ["start_dttm", "end_dttm", "cost"])
    return cur.select(
        hash_key("job_no").alias("maintenance_sk"), "job_no", "start_dttm", "end_dttm", "cost", "load_dttm", "source_id"
    )


def sat_car_cost(car_feed: DataFrame) -> DataFrame:
    v = validity_intervals(car_feed, ["car_code"], "changed_at", ["cost_per_hour"])
    return v.select(
        hash_key("car_code").alias("car_sk"), "car_code", "cost_per_hour", "valid_from_dttm", "valid_to_dttm", "load_dttm", "source_id"
    )


def sat_customer_isactive(renter_feed: DataFrame) -> DataFrame:
    v = validity_intervals(renter_feed, ["customer_no"], "changed_at", ["isactive"])
    return v.select(
        hash_key("customer_no").alias("customer_sk"), "customer_no", "isactive", "valid_from_dttm", "valid_to_dttm", "load_dttm", "source_id"
    )


def sat_rent_is_car_opened(rent_events: DataFrame) -> DataFrame:
    v = validity_intervals(car_events(rent_events), ["rent_code"], "event_dttm", ["kind", "place"])
    return v.select(
        hash_key("rent_code").alias("rent_sk"),
        "rent_code",
        F.col("kind").alias("opened_or_closed"),
        "place",
        "valid_from_dttm",
        "valid_to_dttm",
        "load_dttm",
        "source_id",
    )


def sat_customer_fine(fine_feed: DataFrame) -> DataFrame:
    f = latest_fines(fine_feed)
    return f.select(
        hash_key("customer_no").alias("customer_sk"),
        "customer_no", "fixed_dttm", "fine_reason", "place", "is_paid", "cost", "load_dttm", "source_id",
    )


# ---------------------------------------------------------------------------
# Whole vault


def build_vault(feeds: dict[str, DataFrame]) -> dict[str, DataFrame]:
    r, c, rent, ev, jobs, fines = (feeds[n] for n in FEEDS)
    return {
        "h_customer": hub_customer(r, rent, fines),
        "h_car": hub_car(c, rent, jobs),
        "h_rent": hub_rent(rent, ev),
        "h_licence": hub_licence(r),
        "h_maintenance": hub_maintenance(jobs),
        "l_rent_car": link_rent_car(rent),
        "l_rent_customer": link_rent_customer(rent),
        "l_customer_licence": link_customer_licence(r),
        "l_maintenance_car": link_maintenance_car(jobs),
        "s_car_info": sat_car_info(c),
        "s_customer_info": sat_customer_info(r),
        "s_rent_info": sat_rent_info(rent),
        "s_licence_info": sat_licence_info(r),
        "s_maintenance_info": sat_maintenance_info(jobs),
        "s_car_cost": sat_car_cost(c),
        "s_customer_isactive": sat_customer_isactive(r),
        "s_rent_is_car_opened": sat_rent_is_car_opened(ev),
        "s_customer_fine": sat_customer_fine(fines),
    }


VAULT_TABLES = (
    "h_customer h_car h_rent h_licence h_maintenance l_rent_car l_rent_customer l_customer_licence "
    "l_maintenance_car s_car_info s_customer_info s_rent_info s_licence_info s_maintenance_info "
    "s_car_cost s_customer_isactive s_rent_is_car_opened s_customer_fine"
).split()


def load_vault(spark: SparkSession, root: str, batch: dict[str, DataFrame], batch_id: str | None = None, repeats: bool = True) -> str:
    """Load one batch of raw feeds into the vault kept under ``root``; returns the new version.

    As for the star: raw feeds are staged beside the vault, every table is a function of the
    staged feeds, the new state is written beside the old and committed as a whole, and a load
    started again with the same ``batch_id`` skips tables it already completed. Feeds staged by another model
    have no ``repeats`` to be removed.
    """
    version = versioned.next_version(spark, root, batch_id)
    stage = accumulate(spark, root, batch, repeats=repeats)
    versioned.write_states({f"stage_{name}": df for name, df in stage.items()}, root, version)
    written = {n: spark.read.parquet(versioned.state_path(root, version, f"stage_{n}")) for n in FEEDS}
    versioned.write_states(build_vault(written), root, version)
    versioned.commit(spark, root, version)
    return version


def vault_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(table_name, row_count)`` of every vault table in the committed state."""
    parts = [
        versioned.read_current(spark, root, t).agg(
            F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count")
        )
        for t in VAULT_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def vault_to_star(vault: dict[str, DataFrame]) -> DataFrame:
    """The rental fact derived from the vault, with the hourly rate valid at each rental's start."""
    info = vault["s_rent_info"].select("rent_code", "rent_cost", "rent_start_dttm", "rent_end_dttm")
    cust = vault["l_rent_customer"].groupBy("rent_code").agg(F.min("customer_no").alias("customer_no"))
    car = vault["l_rent_car"].groupBy("rent_code").agg(F.min("car_code").alias("car_code"))
    fact = info.join(cust, "rent_code", "left").join(car, "rent_code", "left")
    rated = lookup_as_of(fact, vault["s_car_cost"], ["car_code"], "rent_start_dttm", {"cost_per_hour": "rate_at_start"})
    return rated.select("rent_code", "customer_no", "car_code", "rent_cost", "rent_start_dttm", "rent_end_dttm", "rate_at_start")


def vault_dimensions(vault: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The star's five dimensions, derived from hubs, links and satellites.

    Where links give a licence several customers or a job several cars, the smallest code counts.
    """
    customers = vault["h_customer"].select("customer_sk", "customer_no").join(
        vault["s_customer_info"].select("customer_no", "passport", "birth_date", "gender", "residence"), "customer_no", "left"
    )
    current_rate = vault["s_car_cost"].where(F.col("valid_to_dttm").isNull()).select("car_code", "cost_per_hour")
    cars = (
        vault["h_car"].select("car_sk", "car_code", "car_model")
        .join(vault["s_car_info"].select("car_code", "brand", "release_year", "model_year"), "car_code", "left")
        .join(current_rate, "car_code", "left")
    )
    holders = vault["l_customer_licence"].groupBy("licence_num").agg(F.min("customer_no").alias("customer_no"))
    licences = vault["s_licence_info"].join(holders, "licence_num", "left").select(
        F.col("licence_sk").alias("licence_id"), "licence_num", "customer_no", "category", "valid_from_dttm", "valid_to_dttm"
    )
    serviced = vault["l_maintenance_car"].groupBy("job_no").agg(F.min("car_code").alias("car_code"))
    jobs = vault["s_maintenance_info"].join(serviced, "job_no", "left").select(
        F.col("maintenance_sk").alias("maintenance_id"), "job_no", "car_code",
        F.to_date("start_dttm").alias("start_date"), F.to_date("end_dttm").alias("end_date"), "cost",
    )
    fines = vault["s_customer_fine"].select(
        hash_key(F.col("customer_no"), ts_text("fixed_dttm")).alias("fine_id"),
        "customer_no", "fixed_dttm", "fine_reason", "place", "cost", (~F.col("is_paid")).alias("is_opened"), F.col("is_paid").alias("is_closed"),
    )
    return {"dim_customer": customers, "dim_car": cars, "dim_licence": licences, "dim_maintenance": jobs, "dim_fine": fines}


# ---------------------------------------------------------------------------
# Entry points


def _t(spark, folder) -> TableFolder:
    return TableFolder(spark, folder)


def run_load_hub_customer(spark, folder):
    t = _t(spark, folder)
    return hub_customer(t.renter_feed, t.rent_feed, t.fine_feed)


def run_load_hub_car(spark, folder):
    t = _t(spark, folder)
    return hub_car(t.car_feed, t.rent_feed, t.service_jobs)


def run_load_hub_rent(spark, folder):
    t = _t(spark, folder)
    return hub_rent(t.rent_feed, t.rent_events)


def run_load_hub_licence(spark, folder):
    return hub_licence(_t(spark, folder).renter_feed)


def run_load_hub_maintenance(spark, folder):
    return hub_maintenance(_t(spark, folder).service_jobs)


def run_load_link_rent_car(spark, folder):
    return link_rent_car(_t(spark, folder).rent_feed)


def run_load_link_rent_customer(spark, folder):
    return link_rent_customer(_t(spark, folder).rent_feed)


def run_load_link_customer_licence(spark, folder):
    return link_customer_licence(_t(spark, folder).renter_feed)


def run_load_link_maintenance_car(spark, folder):
    return link_maintenance_car(_t(spark, folder).service_jobs)


def run_load_sat_car_info(spark, folder):
    return sat_car_info(_t(spark, folder).car_feed)


def run_load_sat_customer_info(spark, folder):
    return sat_customer_info(_t(spark, folder).renter_feed)


def run_load_sat_rent_info(spark, folder):
    return sat_rent_info(_t(spark, folder).rent_feed)


def run_load_sat_licence_info(spark, folder):
    return sat_licence_info(_t(spark, folder).renter_feed)


def run_load_sat_maintenance_info(spark, folder):
    return sat_maintenance_info(_t(spark, folder).service_jobs)


def run_load_sat_car_cost(spark, folder):
    return sat_car_cost(_t(spark, folder).car_feed)


def run_load_sat_customer_isactive(spark, folder):
    return sat_customer_isactive(_t(spark, folder).renter_feed)


def run_load_sat_rent_is_car_opened(spark, folder):
    return sat_rent_is_car_opened(_t(spark, folder).rent_events)


def run_load_sat_customer_fine(spark, folder):
    return sat_customer_fine(_t(spark, folder).fine_feed)


def run_vault_load_batch(spark, folder):
    t = _t(spark, folder)
    root = new_work_dir(spark, "vault")
    load_vault(spark, root, {n: t.read(n) for n in FEEDS})
    return vault_counts(spark, root)


def run_vault_to_star(spark, folder):
    t = _t(spark, folder)
    root = new_work_dir(spark, "vault_star")
    version = load_vault(spark, root, {n: t.read(n) for n in FEEDS})
    vault = {n: spark.read.parquet(versioned.state_path(root, version, n)) for n in VAULT_TABLES}
    derived = {"fct_rent": vault_to_star(vault), **vault_dimensions(vault)}
    versioned.write_states(derived, f"{root}/star", 1)
    versioned.commit(spark, f"{root}/star", 1)
    return versioned.read_current(spark, f"{root}/star", "fct_rent")
