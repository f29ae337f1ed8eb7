"""Keyed tables on plain Parquet whose updates rewrite only what they touch.

Rows are dealt to a fixed number of buckets by a hash of their key.  An update
writes the buckets that it changes into a new folder and then a small version
file, which names the folder of every bucket.  Nothing that a version file
names is ever changed, and readers begin with a version file, so they always
see one whole version.  Version numbers come from the caller (a stream uses its
batch id): a version that is there already is not written again, so a replayed
batch changes nothing.

Choose the number of buckets so that one of them suits one task.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Column with the version that last changed a row.
CHANGED = "changed_in"
_BUCKET = "_bucket"


def _files(spark: SparkSession, path: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def versions(spark: SparkSession, root: str) -> list[int]:
    """All versions of a store, ascending."""
    files, folder = _files(spark, os.path.join(root, "versions"))
    if not files.exists(folder):
        return []
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return sorted(int(name.removesuffix(".json")) for name in names if name.endswith(".json") and name[0] != ".")


def _load(spark: SparkSession, root: str, version: int) -> dict:
    files, name = _files(spark, os.path.join(root, "versions", f"{version}.json"))
    stream = files.open(name)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _commit(spark: SparkSession, root: str, version: int, content: dict) -> None:
    """Write the version file under another name first: it appears whole or not at all."""
    files, target = _files(spark, os.path.join(root, "versions", f"{version}.json"))
    _, draft = _files(spark, os.path.join(root, "versions", f".{version}-{uuid.uuid4().hex[:8]}"))
    stream = files.create(draft)
    stream.write(json.dumps(content).encode())
    stream.close()
    if not files.rename(draft, target):
        files.delete(draft, False)
        raise RuntimeError(f"version {version} of {root} was written by someone else")


def _read(spark: SparkSession, root: str, content: dict, folders: Sequence[str]) -> DataFrame:
    return spark.read.schema(StructType.fromJson(content["schema"])).parquet(
        *[os.path.join(root, folder) for folder in folders])


def read_store(spark: SparkSession, root: str, version: int | None = None) -> DataFrame | None:
    """The newest version, or the newest up to ``version``; None if there is none."""
    found = [v for v in versions(spark, root) if version is None or v <= version]
    if not found:
        return None
    content = _load(spark, root, found[-1])
    return _read(spark, root, content, sorted(content["folders"].values())).select(content["columns"])


def read_changes(spark: SparkSession, root: str, after: int = -1) -> DataFrame | None:
    """Every row that a version later than ``after`` changed, as that version
    left it, for systems that follow the store; None if there is none.

    ``changed_in`` is the version.  Stores of totals also give the values before
    it, as ``old_<measure>``.  Only the buckets that these versions wrote are
    read.
    """
    folders, content = set(), {}
    for version in versions(spark, root):
        if version > after:
            content = _load(spark, root, version)
            folders |= {f for f in content["folders"].values() if f.startswith(f"version={version}-")}
    if not folders:
        return None
    written_in = F.regexp_extract("_metadata.file_path", r"/version=(\d+)-[0-9a-f]+/" + _BUCKET, 1).cast("long")
    return _read(spark, root, content, sorted(folders)).where(F.col(CHANGED) == written_in)


def _update(spark: SparkSession, root: str, updates: DataFrame, keys: Sequence[str], columns: Sequence[str],
            version: int, buckets: int, merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
    found = versions(spark, root)
    if version in found:
        return
    earlier = [v for v in found if v < version]
    content = (_load(spark, root, earlier[-1]) if earlier
               else {"buckets": buckets, "columns": list(columns), "schema": StructType().jsonValue(), "folders": {}})
    bucket = F.pmod(F.xxhash64(*keys), F.lit(content["buckets"])).cast("int")
    updates = updates.persist()
    try:
        touched = [str(row[0]) for row in updates.select(bucket).distinct().collect()]  # at most one row per bucket
        if touched:
            old = [content["folders"][b] for b in touched if b in content["folders"]]
            merged = merge(_read(spark, root, content, old) if old else None, updates)
            content["schema"] = merged.schema.jsonValue()
            folder = f"version={version}-{uuid.uuid4().hex[:8]}"
            (merged.withColumn(_BUCKET, bucket).repartition(len(touched), _BUCKET)
             .write.partitionBy(_BUCKET).parquet(os.path.join(root, folder)))
            content["folders"] |= {b: f"{folder}/{_BUCKET}={b}" for b in touched}
    finally:
        updates.unpersist()
    _commit(spark, root, version, content)


def upsert(spark: SparkSession, root: str, updates: DataFrame, keys: Sequence[str], version: int,
           buckets: int = 16) -> None:
    """Put ``updates`` over the newest version below ``version``.

    Null keys are equal to each other.  If a key comes several times in
    ``updates``, its greatest row counts.  ``buckets`` only matters for the
    first version.
    """
    values = [c for c in updates.columns if c not in keys]

    def merge(old: DataFrame | None, new: DataFrame) -> DataFrame:
        new = new.withColumn(CHANGED, F.lit(version).cast("long"))
        rows = new if old is None else old.unionByName(new)
        return (rows.groupBy(*keys).agg(F.max(F.struct(CHANGED, *values)).alias("_row"))
                .select(*keys, *[f"_row.{c}" for c in values], f"_row.{CHANGED}"))

    _update(spark, root, updates, keys, updates.columns, version, buckets, merge)


def add(spark: SparkSession, root: str, delta: DataFrame, keys: Sequence[str], measures: Sequence[str], version: int,
        buckets: int = 16) -> None:
    """Add ``delta`` to the totals of the newest version below ``version``;
    new keys start from 0.  Null keys are equal to each other."""
    def merge(old: DataFrame | None, new: DataFrame) -> DataFrame:
        new = new.select(*keys, *measures, *[F.lit(None).cast("long").alias(f"old_{m}") for m in measures],
                         F.lit(version).cast("long").alias(CHANGED))
        rows = new if old is None else old.unionByName(new)
        fresh = F.col(CHANGED) == version
        sums = [F.sum(m).cast("long").alias(m) for m in measures]
        before = [F.when(F.max(CHANGED) == version, F.coalesce(F.sum(F.when(~fresh, F.col(m))), F.lit(0)))
                  .otherwise(F.max(f"old_{m}")).cast("long").alias(f"old_{m}") for m in measures]
        return rows.groupBy(*keys).agg(*sums, *before, F.max(CHANGED).alias(CHANGED))

    _update(spark, root, delta, keys, [*keys, *measures], version, buckets, merge)


def publish(spark: SparkSession, root: str, name: str) -> None:
    """Let the view ``name`` show the newest version: one change of metadata."""
    content = _load(spark, root, versions(spark, root)[-1])
    columns = ", ".join(f"`{c}`" for c in content["columns"])
    # Files read by path go into a view as text, so each bucket is a part of a union.
    parts = [f"SELECT {columns} FROM parquet.`{os.path.join(root, folder)}`" for folder in content["folders"].values()]
    if parts:
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {' UNION ALL '.join(parts)}")
