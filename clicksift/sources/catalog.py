"""Catalog tables: SQL over named tables and idempotent inserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_sql(spark: SparkSession, views: dict[str, DataFrame], sql: str) -> DataFrame:
    """Register DataFrames as temporary views and run SQL over them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def insert_table(df: DataFrame, table: str, partition_cols: list[str] | None = None,
                 path: str | None = None) -> None:
    """Write ``df`` into a catalog table.  A partitioned table is written
    with dynamic partition overwrite, so a rerun replaces the partitions it
    contains instead of appending duplicates.  A new table lies at ``path``, or
    in the warehouse."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        writer = df.write.format("parquet")
        if partition_cols:
            writer = writer.partitionBy(*partition_cols)
        if path:
            writer = writer.option("path", path)
        writer.saveAsTable(table)
        return
    (df.select(*spark.table(table).columns).write.option("partitionOverwriteMode", "dynamic")
     .insertInto(table, overwrite=bool(partition_cols)))
