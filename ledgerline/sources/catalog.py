"""Catalog tables declared over existing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline.sources.tables import qualify


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def external_table(
    spark: SparkSession,
    database: str,
    database_location: str,
    table: str,
    schema: StructType,
    path: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Create a database at a location and declare an external table over files at ``path``.

    The files are not moved or copied; dropping the table leaves them in place. An existing
    declaration of the same name is replaced so that it always points at ``path``. A database that
    exists at another location is an error.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{database_location}'")
    found = spark.catalog.getDatabase(database).locationUri
    if qualify(spark, found) != qualify(spark, database_location):
        raise ValueError(f"database {database} is at {found}, not at {database_location}")
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    spark.sql(
        f"CREATE TABLE `{database}`.`{table}` ({_ddl(schema)}) USING {fmt}{opts} LOCATION '{path}'"
    )
    return spark.table(f"`{database}`.`{table}`")
