"""Where jobs keep their intermediate state.

Checkpoints and job state live in the shared folder that the cluster names in
``spark.checkpoint.dir``.  On a local session without that setting a private
temporary folder is used instead, which is only suitable for tests and laptops.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, setting one up locally if absent."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder on shared storage for job state"
            )
        configured = tempfile.mkdtemp(prefix="ledgerline-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/ledgerline/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute a small, reused intermediate once and cut its lineage.

    Used for tables bounded by reference data (such as per-city-and-product summaries) that
    several branches of a query read: without it each branch would rescan the raw feed.
    The data goes to the shared checkpoint folder, so it survives the loss of an executor.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def save_table(df, name: str):
    """Write an intermediate table to the shared folder and return it as read from there.

    Unlike an eager checkpoint this computes the table once, in Parquet, so later steps read
    only the columns they need and Spark knows its size when it plans their joins.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
