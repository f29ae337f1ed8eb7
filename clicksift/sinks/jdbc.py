"""Keyed upserts into a relational database table over JDBC.

The rows are first written in bulk (``batchsize`` rows per round trip) to
a staging table, then one set-based statement merges the staging table
into the target, inserting new keys and overwriting existing ones.  The
merge is idempotent: running it again with the same rows leaves the
target unchanged, so a replayed stream batch is harmless.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def upsert_statement(target: str, staging: str, columns: Sequence[str], keys: Sequence[str],
                     dialect: str = "mysql") -> str:
    """The merge statement for ``dialect`` ('mysql' or 'ansi' MERGE)."""
    cols = ", ".join(columns)
    values = [c for c in columns if c not in keys]
    if dialect == "mysql":
        updates = ", ".join(f"{c} = VALUES({c})" for c in values)
        return (f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging} "
                f"ON DUPLICATE KEY UPDATE {updates}")
    if dialect == "ansi":
        on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
        sets = ", ".join(f"{c} = s.{c}" for c in values)
        inserted = ", ".join(f"s.{c}" for c in columns)
        return (f"MERGE INTO {target} t USING {staging} s ON ({on}) "
                f"WHEN MATCHED THEN UPDATE SET {sets} "
                f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({inserted})")
    raise ValueError(f"unknown dialect {dialect}")


def upsert_jdbc(df: DataFrame, url: str, target: str, keys: Sequence[str],
                properties: dict[str, str], staging: str | None = None,
                dialect: str = "mysql", batch_size: int = 500) -> None:
    """Write ``df`` to ``staging`` over JDBC, then merge it into ``target``.

    The target must have a unique key on ``keys``.  The merge runs as one
    statement on the database through the JVM's JDBC driver manager.
    """
    staging = staging or f"{target}_staging"
    (df.write.mode("overwrite").option("batchsize", str(batch_size))
     .option("truncate", "true").jdbc(url, staging, properties=properties))
    statement = upsert_statement(target, staging, df.columns, keys, dialect)
    jvm = df.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.executeUpdate(statement)
        stmt.close()
    finally:
        conn.close()
