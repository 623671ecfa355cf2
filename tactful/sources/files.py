"""Small file-system helpers over Hadoop's FileSystem API (works for any URI Spark reads)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system names it, or None if it lies in a store that is no mounted disk."""
    fs, p = _fs_and_path(spark, path)
    uri = fs.makeQualified(p).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def _current_version(spark: SparkSession, table: str) -> str | None:
    fs, marks = _fs_and_path(spark, f"{table}/_published")
    if not fs.exists(marks):
        return None
    return max((status.getPath().getName() for status in fs.listStatus(marks)), default=None)


def publish(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` as the new current version of ``table`` and return it, read back.

    Every version has a folder of its own.  It becomes current by one empty
    marker file, created once all its rows are written, so a failure at any step
    leaves the version before it current and complete.  Older versions are kept
    for readers that still use them.
    """
    table = table.rstrip("/")
    before = _current_version(spark, table)
    number = int(before.split("-")[1]) + 1 if before else 1
    version = f"version-{number:08d}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(f"{table}/{version}")
    fs, mark = _fs_and_path(spark, f"{table}/_published/{version}")
    if not fs.createNewFile(mark):
        raise OSError(f"could not publish {table}/{version}")
    return spark.read.parquet(f"{table}/{version}")


def read_published(spark: SparkSession, table: str) -> DataFrame:
    """The current version of a table written by :func:`publish`."""
    table = table.rstrip("/")
    version = _current_version(spark, table)
    if version is None:
        raise FileNotFoundError(f"nothing has been published at {table}")
    return spark.read.parquet(f"{table}/{version}")
