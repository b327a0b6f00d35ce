"""Table states written beside each other, with a commit file for each version.

Parquet has no in-place update, so every load writes a new state into a folder of its own and then commits
it by creating one small file whole. Readers take the greatest committed version, so a stopped load leaves
the state before it intact, and no folder is overwritten while it is being read.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import exists, list_dir, put_once, read_text

COMMITS = "_commits"


def _committed(spark: SparkSession, root: str) -> str | None:
    """Label of the greatest version whose commit file is complete."""
    names = (n for n in list_dir(spark, f"{root}/{COMMITS}") if n.isdigit())
    labels = (read_text(spark, f"{root}/{COMMITS}/{n}") for n in sorted(names, key=int, reverse=True))
    return next((text.strip() for text in labels if text and text.strip()), None)


def _number(version: int | str) -> int:
    return int(str(version).partition("-")[0])


def current_version(spark: SparkSession, root: str) -> int | None:
    label = _committed(spark, root)
    return _number(label) if label else None


def next_version(spark: SparkSession, root: str, batch_id: str | None = None) -> str:
    """Label of the version after all that were tried to commit.

    It names the batch, so tables that a stopped load completed are only taken up again by a load of the same
    ``batch_id``. Without an id every load starts afresh.
    """
    tried = [int(n) for n in list_dir(spark, f"{root}/{COMMITS}") if n.isdigit()]
    return f"{max(tried, default=0) + 1:06d}-{quote(batch_id, safe='') if batch_id else uuid.uuid4().hex}"


def _label(version: int | str) -> str:
    return f"{version:06d}" if isinstance(version, int) else version


def state_path(root: str, version: int | str, table: str) -> str:
    return f"{root}/v{_label(version)}/{table}"


def read_current(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    label = _committed(spark, root)
    if label is None:
        return None
    path = f"{root}/v{label}/{table}"
    return spark.read.parquet(path) if exists(spark, path) else None


def write_state(df: DataFrame, root: str, version: int | str, table: str) -> str:
    """Write one table of a version that isn't committed yet, skipping it when already complete.

    A version given as a number belongs to one micro-batch of a stream, which brings the same rows again
    when it is replayed. Hash keys in hexadecimal take half the space with zstd.
    """
    path = state_path(root, version, table)
    if not exists(df.sparkSession, f"{path}/_SUCCESS"):
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return path


def write_states(tables: dict[str, DataFrame], root: str, version: int | str, parallel: int = 4) -> dict[str, str]:
    """Write several independent tables of one state, running up to ``parallel`` Spark jobs at once.

    Each table is its own job; submitting them from a few threads lets the scheduler overlap
    them instead of leaving the cluster idle between small jobs.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {name: pool.submit(write_state, df, root, version, name) for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def commit(spark: SparkSession, root: str, version: int | str) -> None:
    """Make a version current; an error if another load has committed the same number."""
    if not put_once(spark, f"{root}/{COMMITS}/{_number(version):06d}", _label(version)):
        raise RuntimeError(f"version {_number(version)} of {root} was committed by another load")


# ---------------------------------------------------------------------------
# Partitioned states: only touched partitions are rewritten.


def read_manifest(spark: SparkSession, root: str, table: str) -> dict[str, str]:
    """Partition value -> folder holding that partition's current rows (empty before the first load).

    One entry per partition value (for example per month), so the mapping is small.
    """
    manifest = read_current(spark, root, f"{table}__manifest")
    if manifest is None:
        return {}
    return {r["part"]: r["path"] for r in manifest.collect()}


def read_partitioned(spark: SparkSession, root: str, table: str, parts=None) -> DataFrame | None:
    """Current rows of a partitioned state, optionally only of some partition values."""
    manifest = read_manifest(spark, root, table)
    paths = [p for k, p in sorted(manifest.items()) if parts is None or k in parts]
    return spark.read.parquet(*paths) if paths else None


def write_partitioned(df: DataFrame, root: str, version: int | str, table: str, part_col: str, prior: dict[str, str]) -> dict[str, str]:
    """Write the rewritten partitions of ``df`` (partitioned by ``part_col``) as state ``version``.

    Untouched partitions keep pointing at the folders of earlier versions; the manifest of the
    new version lists every partition and is committed with the version pointer. Returns the
    new manifest, so the same load can read the state it is about to commit.
    """
    spark = df.sparkSession
    path = f"{root}/{table}/v{_label(version)}"
    if not exists(spark, f"{path}/_SUCCESS"):
        df.repartition(F.col(part_col)).write.mode("overwrite").partitionBy(part_col).parquet(path)
    manifest = dict(prior)
    for name in list_dir(spark, path):  # none when the batch had no rows
        column, _, value = name.partition("=")
        if column == part_col:
            manifest[unquote(value)] = f"{path}/{name}"
    write_manifest(spark, root, version, table, manifest)
    return manifest


def write_manifest(spark: SparkSession, root: str, version: int | str, table: str, manifest: dict[str, str]) -> None:
    write_state(spark.createDataFrame(sorted(manifest.items()), "part string, path string"), root, version, f"{table}__manifest")
