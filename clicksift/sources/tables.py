"""Locating the input tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def last_change(spark: SparkSession, path: str) -> tuple[int, int]:
    """Time of the last change and size in bytes of a stored table."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(path).getModificationTime(), fs.getContentSummary(path).getLength()


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; filters and projections applied
    later are pushed into the Parquet scan by Catalyst."""
    return spark.read.parquet(table_path(base_dir, name))
