"""Does the star that is derived from the vault agree with the star loaded from the feeds, and which keys does either lack?"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import new_work_dir, save_table
from ledgerline.plans.warehouse import star, vault
from ledgerline.sources import versioned
from ledgerline.sources.tables import TableFolder

#: For each table its natural key and the columns that both models hold.
SHARED = {
    "dim_customer": (["customer_no"], ["passport", "birth_date", "residence"]),
    "dim_car": (["car_code"], ["brand", "release_year", "model_year", "cost_per_hour"]),
    "dim_licence": (["licence_num"], ["customer_no", "category", "valid_from_dttm", "valid_to_dttm"]),
    "dim_maintenance": (["job_no"], ["car_code", "start_date", "end_date", "cost"]),
    "dim_fine": (["customer_no", "fixed_dttm"], ["fine_reason", "place", "cost", "is_closed"]),
    "fct_rent": (["rent_code"], ["customer_no", "car_code", "cost", "start_rent_dttm", "end_rent_dttm"]),
}

_SIDES_SQL = {
    "dim_customer": (star.LOAD_DIM_CUSTOMER_SQL, vault.LOAD_SAT_CUSTOMER_INFO_SQL),
    "dim_car": (
        star.LOAD_DIM_CAR_SQL,
        f"SELECT i.*, c.cost_per_hour FROM ({vault.LOAD_SAT_CAR_INFO_SQL}) i "
        f"LEFT JOIN (SELECT * FROM ({vault.LOAD_SAT_CAR_COST_SQL}) WHERE valid_to_dttm IS NULL) c USING (car_code)",
    ),
    "dim_licence": (
        star.LOAD_DIM_LICENCE_SQL,
        f"SELECT i.*, h.customer_no FROM ({vault.LOAD_SAT_LICENCE_INFO_SQL}) i "
        "LEFT JOIN (SELECT licence_num, min(customer_no) AS customer_no FROM renter_feed GROUP BY licence_num) h USING (licence_num)",
    ),
    "dim_maintenance": (
        star.LOAD_DIM_MAINTENANCE_SQL,
        "SELECT i.job_no, c.car_code, CAST(i.start_dttm AS DATE) AS start_date, CAST(i.end_dttm AS DATE) AS end_date, i.cost "
        f"FROM ({vault.LOAD_SAT_MAINTENANCE_INFO_SQL}) i "
        "LEFT JOIN (SELECT job_no, min(car_code) AS car_code FROM service_jobs GROUP BY job_no) c USING (job_no)",
    ),
    "dim_fine": (star.LOAD_DIM_FINE_SQL, f"SELECT *, is_paid AS is_closed FROM ({vault.LOAD_SAT_CUSTOMER_FINE_SQL})"),
    "fct_rent": (
        star.LOAD_FCT_RENT_SQL,
        f"SELECT *, rent_cost AS cost, rent_start_dttm AS start_rent_dttm, rent_end_dttm AS end_rent_dttm FROM ({vault.VAULT_TO_STAR_SQL})",
    ),
}


def _counts_sql(table: str) -> str:
    (keys, columns), (ours, theirs) = SHARED[table], _SIDES_SQL[table]
    differ = " OR ".join(f"s.{c} IS DISTINCT FROM v.{c}" for c in columns)
    return f"""SELECT '{table}' AS table_name, count(s.side) AS n_star, count(v.side) AS n_vault,
    count(*) FILTER (WHERE s.side IS NULL OR v.side IS NULL) AS n_unmatched,
    count(*) FILTER (WHERE s.side = v.side AND ({differ})) AS n_differing
FROM (SELECT *, 1 AS side FROM ({ours})) s FULL JOIN (SELECT *, 1 AS side FROM ({theirs})) v ON {" AND ".join(f"s.{k} = v.{k}" for k in keys)}"""


STAR_VAULT_RECONCILIATION_SQL = "\nUNION ALL ".join(map(_counts_sql, SHARED))

#: For each table of the star the vault's hub of its keys, if there is one, and the satellite that describes them.
DESCRIBED = {
    "dim_customer": ("h_customer", "s_customer_info"),
    "dim_car": ("h_car", "s_car_info"),
    "dim_licence": ("h_licence", "s_licence_info"),
    "dim_maintenance": ("h_maintenance", "s_maintenance_info"),
    "dim_fine": (None, "s_customer_fine"),
    "fct_rent": ("h_rent", "s_rent_info"),
}

_HOLDERS_SQL = {
    "dim_customer": (vault.LOAD_HUB_CUSTOMER_SQL, vault.LOAD_SAT_CUSTOMER_INFO_SQL),
    "dim_car": (vault.LOAD_HUB_CAR_SQL, vault.LOAD_SAT_CAR_INFO_SQL),
    "dim_licence": (vault.LOAD_HUB_LICENCE_SQL, vault.LOAD_SAT_LICENCE_INFO_SQL),
    "dim_maintenance": (vault.LOAD_HUB_MAINTENANCE_SQL, vault.LOAD_SAT_MAINTENANCE_INFO_SQL),
    "dim_fine": (None, vault.LOAD_SAT_CUSTOMER_FINE_SQL),
    "fct_rent": (vault.LOAD_HUB_RENT_SQL, vault.LOAD_SAT_RENT_INFO_SQL),
}


def _gaps_sql(table: str) -> str:
    (key, *others), (hub, satellite) = SHARED[table][0], _HOLDERS_SQL[table]
    fixed = others[0] if others else "CAST(NULL AS TIMESTAMP)"
    keys = lambda sql: f"(SELECT {key} AS natural_key, {fixed} AS fixed_dttm FROM ({sql}))"
    known = f"(SELECT {key} AS natural_key, load_dttm, source_id FROM ({hub}))" if hub else "(SELECT NULL AS natural_key, NULL AS load_dttm, NULL AS source_id LIMIT 0)"
    everywhere = " UNION ".join([keys(_SIDES_SQL[table][0]), keys(satellite), *([keys(hub)] if hub else [])])
    return f"""SELECT * FROM (
    SELECT '{table}' AS table_name, a.natural_key, a.fixed_dttm,
        EXISTS (SELECT 1 FROM {keys(_SIDES_SQL[table][0])} s WHERE s.natural_key = a.natural_key AND s.fixed_dttm IS NOT DISTINCT FROM a.fixed_dttm) AS in_star,
        {"h.natural_key IS NOT NULL" if hub else "CAST(NULL AS BOOLEAN)"} AS in_hub,
        EXISTS (SELECT 1 FROM {keys(satellite)} s WHERE s.natural_key = a.natural_key AND s.fixed_dttm IS NOT DISTINCT FROM a.fixed_dttm) AS in_satellite,
        h.load_dttm, h.source_id
    FROM ({everywhere}) a LEFT JOIN {known} h ON h.natural_key = a.natural_key
) WHERE in_star <> in_satellite OR in_star <> in_hub"""


STAR_VAULT_DIMENSION_GAPS_SQL = "\nUNION ALL ".join(map(_gaps_sql, SHARED))


def compare_tables(table: str, ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """``(table_name, key, in_star, in_vault, differs)`` for every key of either side, from one exchange by key."""
    keys, columns = SHARED[table]
    side = lambda df, name: df.select(*keys, F.struct(*columns).alias("held"), F.lit(name).alias("side"))
    held = lambda name: F.max(F.when(F.col("side") == name, F.col("held")))
    both = side(ours, "star").unionByName(side(theirs, "vault")).groupBy(*keys).agg(held("star").alias("star"), held("vault").alias("vault"))
    in_star, in_vault = F.col("star").isNotNull(), F.col("vault").isNotNull()
    return both.select(
        F.lit(table).alias("table_name"), F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key"),
        in_star.alias("in_star"), in_vault.alias("in_vault"), (in_star & in_vault & ~F.col("star").eqNullSafe(F.col("vault"))).alias("differs"),
    )


def derived_star(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The star's dimensions and fact from the vault alone, with the keys that a satellite describes."""
    found = vault.vault_dimensions(tables)
    for name, key, satellite in (("dim_customer", "customer_no", "s_customer_info"), ("dim_car", "car_code", "s_car_info")):
        found[name] = found[name].join(tables[satellite].select(key), key, "left_semi")
    names = {"rent_cost": "cost", "rent_start_dttm": "start_rent_dttm", "rent_end_dttm": "end_rent_dttm"}
    return found | {"fct_rent": vault.vault_to_star(tables).withColumnsRenamed(names)}


def reconcile(spark: SparkSession, feeds: dict[str, DataFrame], root: str) -> DataFrame:
    """Keys of both models, keys of one only, and keys whose columns differ, for each table of the star.

    The derived star is written under ``root``, and beside it ``differing_keys``: every key that one side
    lacks or that differs.
    """
    version = vault.load_vault(spark, f"{root}/vault", feeds)
    tables = {n: spark.read.parquet(versioned.state_path(f"{root}/vault", version, n)) for n in vault.VAULT_TABLES}
    paths = versioned.write_states(derived_star(tables), f"{root}/star", 1)
    direct = star.build_star(feeds)
    compared = save_table(reduce(DataFrame.unionByName, [compare_tables(t, direct[t], spark.read.parquet(paths[t])) for t in SHARED]), "compared-keys")
    versioned.write_state(compared.where("differs or not in_star or not in_vault"), f"{root}/star", 1, "differing_keys")
    versioned.commit(spark, f"{root}/star", 1)
    names = spark.createDataFrame([(t,) for t in SHARED], "table_name string")  # a table without keys has a row too
    return names.join(compared, "table_name", "left").groupBy("table_name").agg(
        F.count_if("in_star").alias("n_star"), F.count_if("in_vault").alias("n_vault"),
        F.count_if(F.col("in_star") != F.col("in_vault")).alias("n_unmatched"), F.count_if("differs").alias("n_differing"),
    )


def dimension_gaps(stars: dict[str, DataFrame], vaults: dict[str, DataFrame]) -> DataFrame:
    """Every key that the star, its hub or its satellite holds and another of them lacks.

    ``in_star``, ``in_hub`` and ``in_satellite`` tell who has the key; fines have no hub, so their in_hub is NULL.
    ``load_dttm`` and ``source_id`` say when and whence the hub first had it. Each table takes one exchange by key.
    """

    def gaps(table: str) -> DataFrame:
        (key, *others), (hub, satellite) = SHARED[table][0], DESCRIBED[table]
        fixed = F.col(others[0]) if others else F.lit(None).cast("timestamp_ntz")
        arrival = F.struct("load_dttm", "source_id")

        def held(df: DataFrame, name: str, first=F.lit(None).cast("struct<load_dttm: timestamp_ntz, source_id: string>")) -> DataFrame:
            return df.select(F.col(key).alias("natural_key"), fixed.alias("fixed_dttm"), F.lit(name).alias("holder"), first.alias("first"))

        holders = [held(stars[table], "star"), held(vaults[satellite], "satellite"), *([held(vaults[hub], "hub", arrival)] if hub else [])]
        has = lambda name: F.some(F.col("holder") == name)
        found = reduce(DataFrame.unionByName, holders).groupBy("natural_key", "fixed_dttm").agg(
            has("star").alias("in_star"), (has("hub") if hub else F.lit(None).cast("boolean")).alias("in_hub"),
            has("satellite").alias("in_satellite"), F.max("first").alias("first"),
        )
        return found.where("in_star <> in_satellite OR in_star <> in_hub").select(
            F.lit(table).alias("table_name"), "natural_key", "fixed_dttm", "in_star", "in_hub", "in_satellite", "first.load_dttm", "first.source_id"
        )

    return reduce(DataFrame.unionByName, map(gaps, SHARED))


def run_star_vault_dimension_gaps(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    feeds = {n: t.read(n) for n in star.FEEDS}
    return dimension_gaps(star.build_star(feeds), vault.build_vault(feeds))


def run_star_vault_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return reconcile(spark, {n: t.read(n) for n in star.FEEDS}, new_work_dir(spark, "reconciliation"))
