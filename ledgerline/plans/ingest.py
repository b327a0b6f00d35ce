"""Typing and validation of the raw regional feeds, with quarantine of unusable rows.

Each job keeps every input row: usable rows go to a typed table, rows that cannot be used
go, with their raw text and the reason, to a quarantine table, and the counts are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.config import new_work_dir
from ledgerline.functions.dates import epoch_days_to_date
from ledgerline.functions.prices import parse_price
from ledgerline.sources.tables import TableFolder


def validate_prices(price_reports: DataFrame) -> DataFrame:
    """Every price row with its raw text, the parsed (optionally signed) price and a validity flag."""
    price = parse_price("price", signed=True)
    return price_reports.select(
        "city_id",
        "product_id",
        F.col("price").alias("raw_price"),
        price.alias("price"),
        (F.col("city_id").isNotNull() & F.col("product_id").isNotNull() & price.isNotNull()).alias("is_valid"),
    )


def ingest_prices(price_reports: DataFrame, valid_path: str, quarantine_path: str) -> DataFrame:
    """Write valid typed rows and quarantined raw rows; return ``(table, rows)`` counts."""
    typed = validate_prices(price_reports)
    typed.where("is_valid").write.mode("overwrite").parquet(valid_path)
    reason = (
        F.when(F.col("city_id").isNull(), F.lit("missing city_id"))
        .when(F.col("product_id").isNull(), F.lit("missing product_id"))
        .otherwise(F.lit("unparseable price"))
    )
    typed.where(~F.col("is_valid")).withColumn("reason", reason).write.mode("overwrite").parquet(quarantine_path)
    spark = price_reports.sparkSession
    return written_counts(spark, {"valid": valid_path, "quarantine": quarantine_path})


def written_counts(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    parts = [spark.read.parquet(p).agg(F.lit(name).alias("table"), F.count(F.lit(1)).alias("rows")) for name, p in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_members(members: DataFrame, city_links: DataFrame) -> DataFrame:
    """The member export with its seven columns unchanged plus usability flags.

    ``mapped`` tests the location against the crosswalk's location ids, a small table that is
    deduplicated and broadcast; no member row is dropped or repeated.
    """
    locations = (
        city_links.where(F.col("ok_city_id").isNotNull())
        .select(F.col("ok_city_id").alias("id_location"))
        .distinct()
        .withColumn("_mapped", F.lit(True))
    )
    cols = [f.name for f in schemas.MEMBERS.fields]
    return members.select(*cols).join(locations, "id_location", "left").select(
        *cols,
        epoch_days_to_date(F.col("birth_date")).alias("birth_day"),
        F.col("birth_date").isNotNull().alias("has_birth"),
        F.coalesce(F.col("gender").isin(1, 2), F.lit(False)).alias("gender_known"),
        F.coalesce(F.col("_mapped"), F.lit(False)).alias("mapped"),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """``(column, nulls)`` for every column, from one aggregation pass."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("nulls")) for c in df.columns])
    )
    return agg.select(stacked.alias("s")).select("s.column", "s.nulls")


def ingest_members(members: DataFrame, city_links: DataFrame, typed_path: str) -> DataFrame:
    """Write the typed member table and return per-column NULL counts of what was written."""
    validate_members(members, city_links).write.mode("overwrite").parquet(typed_path)
    return null_counts(members.sparkSession.read.parquet(typed_path))


def run_price_ingest_validate(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    root = new_work_dir(spark, "price_ingest")
    ingest_prices(t.price_reports, f"{root}/valid", f"{root}/quarantine").write.parquet(f"{root}/counts")
    cols = ["city_id", "product_id", "raw_price", "price", "is_valid"]
    return spark.read.parquet(f"{root}/valid").select(cols).unionByName(spark.read.parquet(f"{root}/quarantine").select(cols))


def run_member_ingest_validate(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    root = new_work_dir(spark, "member_ingest")
    ingest_members(t.members, t.city_links, f"{root}/members").write.parquet(f"{root}/null_counts")
    return spark.read.parquet(f"{root}/members")
