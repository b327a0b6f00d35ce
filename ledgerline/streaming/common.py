"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerline.sources import versioned


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything present, then surface errors."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start(writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def publish_snapshot(df: DataFrame, root: str, batch_id: int, table: str = "current") -> None:
    """Write a complete result as the state of ``batch_id`` and point readers at it."""
    version = batch_id + 1
    if (versioned.current_version(df.sparkSession, root) or 0) >= version:
        return
    df.write.mode("overwrite").parquet(versioned.state_path(root, version, table))
    versioned.commit(df.sparkSession, root, version)


def read_published(spark: SparkSession, root: str, table: str = "current") -> DataFrame | None:
    return versioned.read_current(spark, root, table)
