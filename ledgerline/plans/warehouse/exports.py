"""What is new or different in the star since the last export, for systems that keep a copy of it."""

from __future__ import annotations

import datetime as dt
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import new_work_dir
from ledgerline.functions.dates import ntz_literal
from ledgerline.plans.warehouse import star
from ledgerline.plans.warehouse.reconcile import SHARED
from ledgerline.sources import versioned
from ledgerline.sources.tables import TableFolder

DEFAULT_SINCE = dt.datetime(2026, 6, 1)
#: The natural key of each exported table.
KEYS = {table: keys for table, (keys, _) in SHARED.items()}
UNTIL = "exported_until"


def sql_over(prefix: str, sql: str) -> str:
    """``sql`` reading ``<prefix>_<feed>`` in place of each feed."""
    return re.sub(rf"\b({'|'.join(star.FEEDS)})\b", rf"{prefix}_\1", sql)


def _changes_sql(table: str, new: str) -> str:
    key, *others = KEYS[table]
    old, same = sql_over("old", new), " AND ".join(f"o.{k} = n.{k}" for k in KEYS[table])
    return f"""SELECT '{table}' AS table_name, {key} AS natural_key, {others[0] if others else "CAST(NULL AS TIMESTAMP)"} AS fixed_dttm,
    CASE WHEN EXISTS (SELECT 1 FROM ({old}) o WHERE {same}) THEN 'changed' ELSE 'added' END AS change
FROM (SELECT * FROM ({new}) EXCEPT SELECT * FROM ({old})) n"""


STAR_CHANGE_EXPORT_SQL = "WITH {}\n{}".format(
    ",\n".join(f"old_{feed} AS (SELECT * FROM {feed} WHERE load_dttm < TIMESTAMP '2026-06-01')" for feed in star.FEEDS),
    "\nUNION ALL ".join(
        _changes_sql(table, sql)
        for table, sql in {
            "dim_customer": star.LOAD_DIM_CUSTOMER_SQL, "dim_car": star.LOAD_DIM_CAR_SQL, "dim_licence": star.LOAD_DIM_LICENCE_SQL,
            "dim_maintenance": star.LOAD_DIM_MAINTENANCE_SQL, "dim_fine": star.LOAD_DIM_FINE_SQL, "fct_rent": star.STAR_LOAD_BATCH_SQL,
        }.items()
    ),
)


def new_or_different(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``new`` whose key ``old`` lacks or holds with other values; ``change`` is ``added`` or ``changed``.

    Both tables have one row a key. NULL equals NULL.
    """
    before = old.select(*keys, F.struct(*new.columns).alias("before"))
    change = F.when(F.col("before").isNull(), "added").when(~F.struct(*new.columns).eqNullSafe(F.col("before")), "changed")
    return new.join(before, keys, "left").select(*new.columns, change.alias("change")).where("change IS NOT NULL")


def export_changes(spark: SparkSession, feeds: dict[str, DataFrame], root: str, since: dt.datetime | None = None) -> DataFrame:
    """Write the star's rows that rows loaded from ``since`` on have added or changed, and return their keys.

    Each table's full new rows go to the next version under ``root``; put in place of a copy's rows with the
    same key, they bring the copy up to date. The version also records up to when feeds were exported. Without
    ``since`` an export starts there, and the first one brings everything. Returned is
    ``(table_name, natural_key, fixed_dttm, change)``; fixed_dttm is NULL except for fines.
    """
    if since is None:
        last = versioned.read_current(spark, root, UNTIL)
        since = last.first()[0] if last else dt.datetime(1900, 1, 1)
    old = star.build_star({n: df.where(F.col("load_dttm") < ntz_literal(since)) for n, df in feeds.items()})
    new = star.build_star(feeds)
    version = versioned.next_version(spark, root)
    paths = versioned.write_states({t: new_or_different(old[t], new[t], keys) for t, keys in KEYS.items()}, root, version)
    newest = reduce(DataFrame.unionByName, [df.agg(F.max("load_dttm").alias("at")) for df in feeds.values()]).agg(F.max("at")).first()[0]
    until = max(since, newest + dt.timedelta(microseconds=1)) if newest else since
    versioned.write_state(spark.createDataFrame([(until,)], "until timestamp_ntz"), root, version, UNTIL)
    versioned.commit(spark, root, version)

    def listed(table: str) -> DataFrame:
        key, *others = KEYS[table]
        fixed = F.col(others[0]) if others else F.lit(None).cast("timestamp_ntz")
        return spark.read.parquet(paths[table]).select(F.lit(table).alias("table_name"), F.col(key).alias("natural_key"), fixed.alias("fixed_dttm"), "change")

    return reduce(DataFrame.unionByName, map(listed, KEYS))


def run_star_change_export(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return export_changes(spark, {n: t.read(n) for n in star.FEEDS}, new_work_dir(spark, "star-changes"), DEFAULT_SINCE)
