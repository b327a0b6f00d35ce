"""What the corpus operators share: reading tables, and the fold that training may not see."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import save_table
from ledgerline.sources.tables import table_path

#: A word: a run of characters other than the ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"
#: Column that holds the doc_id of a row while it has one of its own.
GIVEN = "_given_doc_id"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """True for the documents that no model may learn from: one fold, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % folds == 0


def with_own_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with a doc_id for each row alone; ``given_ids`` takes it back.

    Rows without a doc_id, and rows that share one, get new ids beyond the greatest. Only these rows are written.
    """
    named = docs.withColumn(GIVEN, F.col("doc_id"))
    counts = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 or doc_id is null")
    unclear = save_table(counts.select(F.col("doc_id").alias("unclear_id")), "unclear-ids")
    if unclear.isEmpty():
        return named
    found = named["doc_id"].eqNullSafe(unclear["unclear_id"])
    first = (docs.agg(F.max("doc_id")).first()[0] or 0) + 1
    renamed = save_table(named.join(unclear, found, "left_semi").withColumn("doc_id", F.lit(first) + F.monotonically_increasing_id()), "renamed-rows")
    return named.join(unclear, found, "left_anti").unionByName(renamed)


def given_ids(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_id", F.col(GIVEN)).drop(GIVEN)


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs``, columns as they are, whose doc_id is not in the one-column ``ids``.

    The ids are written first. Spark then knows their size when it plans the join, and moves the documents
    only if the ids are too many to send to every task.
    """
    dropped = save_table(ids.toDF("dropped_id"), "dropped-ids")
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")
