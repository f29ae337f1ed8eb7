"""Tables that are replaced as a whole, on plain Parquet.

A path being read must not be overwritten, so every write puts a complete new
version into its own folder ``<root>/version=<n>``.  For tables that are
updated key by key see :mod:`clicksift.sinks.buckets`.  A version is visible once Spark's
``_SUCCESS`` marker exists.  Of the versions written by one application the
newest ``KEPT`` stay; it removes its older ones.  Version numbers are chosen by the caller (a
stream uses its batch id), which makes a replayed batch rewrite its own
folder with the same content instead of applying twice.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

_VERSION_DIR = re.compile(r"^version=(\d+)$")
KEPT = 3
# Version folders that this application has written, oldest first, by store.
_WRITTEN: dict[str, list[str]] = {}


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions below ``root`` whose write completed, ascending."""
    fs, path = _fs(spark, root)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        m = _VERSION_DIR.match(status.getPath().getName())
        if m and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                status.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def child_dirs(spark: SparkSession, root: str) -> list[str]:
    """Names of the sub-folders of ``root`` (any Hadoop file system), sorted."""
    fs, path = _fs(spark, root)
    if not fs.exists(path):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory())


def version_path(root: str, version: int) -> str:
    return os.path.join(root, f"version={version}")


def read_version(spark: SparkSession, root: str, version: int | None = None,
                 schema: str | None = None) -> DataFrame | None:
    """A committed version (the newest by default, or the newest at or
    below ``version``); None when there is none."""
    versions = committed_versions(spark, root)
    if version is not None:
        versions = [v for v in versions if v <= version]
    if not versions:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(version_path(root, versions[-1]))


def write_version(df: DataFrame, root: str, version: int) -> str:
    path = version_path(root, version)
    df.write.mode("overwrite").parquet(path)
    written = _WRITTEN.setdefault(root, [])
    if path in written:
        written.remove(path)
    written.append(path)
    while len(written) > KEPT:
        fs, old = _fs(df.sparkSession, written.pop(0))
        fs.delete(old, True)
    return path
