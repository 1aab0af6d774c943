"""File-system helpers that go through Spark's Hadoop client (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when there is a file or folder at ``path``."""
    fs, p = _located(spark, path)
    return fs.exists(p)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and holds at least one file."""
    fs, p = _located(spark, path)
    return fs.exists(p) and len(fs.listStatus(p)) > 0


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the partition folders (``column=value``) in ``path``; none if it doesn't exist."""
    fs, p = _located(spark, path)
    if not fs.exists(p):
        return []
    return [f.getPath().getName() for f in fs.listStatus(p) if f.isDirectory() and "=" in f.getPath().getName()]
