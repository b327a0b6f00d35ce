"""Typed access to a folder holding one Parquet dataset per raw table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerline import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


class TableFolder:
    """Reads ``<folder>/<name>.parquet`` with the fixed schema of each known table.

    Column pruning and filter pushdown reach the Parquet scan, so callers select only
    what they use.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def read(self, name: str) -> DataFrame:
        schema = schemas.TABLES.get(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self.read(name)
        raise AttributeError(name)

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """The table as a file stream; a single-file table is matched through a glob."""
        path = self.path(name)
        reader = self.spark.readStream.schema(schemas.TABLES[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if not is_dir(self.spark, path):
            path = path[:-1] + "[" + path[-1] + "]"
        return reader.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder, empty when it does not exist."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of a path, used to compare input and output locations."""
    fs, hpath = _fs(spark, path)
    return str(fs.makeQualified(hpath)).rstrip("/")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file (overwriting), used for commit pointers."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def put_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file whole or not at all; False if it exists already, which leaves it as it is.

    The text is written aside and the file renamed, so a reader never sees a part of it.
    """
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        return False
    aside = f"{path}.{uuid.uuid4().hex}.tmp"
    write_text(spark, aside, text)
    return bool(fs.rename(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(aside), hpath))
