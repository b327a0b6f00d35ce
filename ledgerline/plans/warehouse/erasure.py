"""Erase customers from the warehouse while their rentals, and the revenue from them, stay."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import new_work_dir
from ledgerline.functions.dates import ntz_literal
from ledgerline.functions.keys import hash_key, ts_text
from ledgerline.plans.warehouse import star, vault
from ledgerline.plans.warehouse.exports import sql_over
from ledgerline.sources import versioned
from ledgerline.sources.tables import TableFolder

DEFAULT_LEFT_BEFORE = dt.datetime(2026, 1, 1)
#: Columns, in any table, by which a customer can be recognised: numbers, names, papers, and keys made from them.
IDENTIFYING = {
    "customer_no", "full_name", "passport", "licence_num", "customer_id", "customer_sk", "licence_id", "licence_sk", "fine_id", "link_sk",
}

PERSONAL_DATA_ERASURE_SQL = f"""WITH gone AS (
    SELECT customer_no FROM ({vault.LOAD_SAT_CUSTOMER_ISACTIVE_SQL})
    WHERE valid_to_dttm IS NULL AND NOT isactive AND valid_from_dttm < TIMESTAMP '2026-01-01'
),
kept_renter_feed AS (SELECT * FROM renter_feed WHERE customer_no NOT IN (SELECT customer_no FROM gone)),
kept_rent_feed AS (SELECT * REPLACE (CASE WHEN customer_no NOT IN (SELECT customer_no FROM gone) THEN customer_no END AS customer_no) FROM rent_feed),
kept_car_feed AS (SELECT * FROM car_feed)
SELECT rent_code, customer_no, car_code, cost, start_rent_dttm, end_rent_dttm FROM ({sql_over("kept", star.LOAD_FCT_RENT_SQL)})"""


def departed_customers(renter_feed: DataFrame, left_before: dt.datetime = DEFAULT_LEFT_BEFORE) -> DataFrame:
    """``customer_no`` of customers who have been inactive since before a moment."""
    last = vault.sat_customer_isactive(renter_feed).where(F.col("valid_to_dttm").isNull() & ~F.col("isactive"))
    return last.where(F.col("valid_from_dttm") < ntz_literal(left_before)).select("customer_no")


def without_customers(feeds: dict[str, DataFrame], customers: DataFrame) -> dict[str, DataFrame]:
    """The feeds without these customers' versions and fines, and with their rentals left to nobody."""
    rentals = feeds["rent_feed"]
    marked = rentals.join(customers.withColumn("erased", F.lit(True)), "customer_no", "left")
    number = F.when(F.col("erased").isNull(), F.col("customer_no")).alias("customer_no")
    return feeds | {
        "renter_feed": feeds["renter_feed"].join(customers, "customer_no", "left_anti").select(feeds["renter_feed"].columns),
        "fine_feed": feeds["fine_feed"].join(customers, "customer_no", "left_anti").select(feeds["fine_feed"].columns),
        "rent_feed": marked.select(*[number if c == "customer_no" else c for c in rentals.columns]),
    }


def _marks(columns: list[Column | str]) -> Column:
    """One row for each value that isn't NULL, as a 128-bit checksum in place of the longer texts and keys."""
    values = [F.col(c) if isinstance(c, str) else c for c in columns]
    marks = [F.when(v.isNotNull(), F.struct(F.xxhash64(F.lit(0), v).alias("mark_a"), F.xxhash64(F.lit(1), v).alias("mark_b"))) for v in values]
    return F.inline(F.array_compact(F.array(*marks)))


def traces(feeds: dict[str, DataFrame], customers: DataFrame) -> DataFrame:
    """``(mark_a, mark_b)`` of every text and key that gives one of these customers away and that no other customer holds."""
    number = F.col("customer_no")
    held = {
        "renter_feed": [number, "full_name", "passport", "licence_num", hash_key("licence_num"), hash_key("customer_no", "licence_num")],
        "rent_feed": [number, hash_key("rent_code", "customer_no")],
        "fine_feed": [number, hash_key(number, ts_text("fixed_dttm"))],
    }
    gone = customers.withColumn("erased", F.lit(True))
    values = [feeds[n].join(gone, "customer_no", "left").select("erased", _marks([hash_key(number), *cols])) for n, cols in held.items()]
    marked = reduce(DataFrame.unionByName, values).groupBy("mark_a", "mark_b").agg(F.every(F.col("erased").isNotNull()).alias("only_erased"))
    return marked.where("only_erased").select("mark_a", "mark_b")


def remains(tables: dict[str, DataFrame], found: DataFrame) -> DataFrame:
    """``(table_name, n_values)`` of the tables in which any of the values ``found``, as ``traces`` marks them, is left.

    The marks are joined to the values of all tables at once: a semi join would be made for each table, and
    work out ``found`` anew each time.
    """
    names = [n for n, table in tables.items() if IDENTIFYING & set(table.columns)]
    parts = [tables[n].select(F.lit(i).alias("i"), _marks([c for c in tables[n].columns if c in IDENTIFYING])) for i, n in enumerate(names)]
    left = reduce(DataFrame.unionByName, parts).join(found, ["mark_a", "mark_b"]).groupBy("i").agg(F.count("*").alias("n_values"))
    return left.select(F.array(*map(F.lit, names))[F.col("i")].alias("table_name"), "n_values")


def erase_customers(spark: SparkSession, feeds: dict[str, DataFrame], customers: DataFrame, root: str) -> DataFrame:
    """Write star and vault anew under ``root`` without ``customers`` (``customer_no``); returns the rental fact.

    Both models, and the feeds staged beside them, are what a load would write had the customers never been
    named: their rentals stay, with no customer. The written tables are then searched for what gives an erased
    customer away, unless another customer holds it too; if anything is found, the job fails and names the
    tables. ``root`` must be a new folder, as earlier versions of a warehouse still hold the customers. Remove
    those, and the raw feeds, once the new warehouse is in use. The customers' numbers are cached while the job
    runs, and written nowhere.
    """
    if versioned.current_version(spark, f"{root}/star") or versioned.current_version(spark, f"{root}/vault"):
        raise ValueError(f"{root} already holds a warehouse, with versions from before the erasure")
    erased = customers.select("customer_no").where("customer_no IS NOT NULL").distinct().persist()
    try:
        kept = without_customers(feeds, erased)
        states = {"star": star.load_star(spark, f"{root}/star", kept)}
        loaded = {n: spark.read.parquet(versioned.state_path(f"{root}/star", states["star"], f"stage_{n}")) for n in star.FEEDS}
        states["vault"] = vault.load_vault(spark, f"{root}/vault", loaded, repeats=False)
        staged = [f"stage_{n}" for n in star.FEEDS]
        written = {
            f"{model}/{table}": spark.read.parquet(versioned.state_path(f"{root}/{model}", states[model], table))
            for model, tables in (("star", star.STAR_TABLES), ("vault", vault.VAULT_TABLES)) for table in [*tables, *staged]
        }
        left = sorted(r["table_name"] for r in remains(written, traces(feeds, erased)).collect())
        if left:
            raise RuntimeError(f"erased customers can still be recognised in {', '.join(left)}")
    finally:
        erased.unpersist()
    return written["star/fct_rent"].select("rent_code", "customer_no", "car_code", "cost", "start_rent_dttm", "end_rent_dttm")


def run_personal_data_erasure(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    feeds = {n: t.read(n) for n in star.FEEDS}
    return erase_customers(spark, feeds, departed_customers(feeds["renter_feed"]), new_work_dir(spark, "erasure"))
