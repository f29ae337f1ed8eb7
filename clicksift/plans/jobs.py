"""Batch jobs that write their results: the production form of the
reports.  Each job reads the raw tables of ``data_dir`` and writes below
``out_dir``; reruns over the same input leave the outputs unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksift.operators import beacons as B
from clicksift.operators import cells as C
from clicksift.operators import export as X
from clicksift.operators import geo as G
from clicksift.operators import moderation as M
from clicksift.operators import quality as QG
from clicksift.operators import relational as R
from clicksift.operators import sessions as S
from clicksift.operators import traffic as T
from clicksift.plans import beacon_queries, side_queries, stored
from clicksift.plans.inputs import beacon_lines
from clicksift.sinks import buckets, keyed, text
from clicksift.sources.tables import read_table
from clicksift.sources.text import scan_archive

REGION_KEY = ["day", "country", "province"]


def store_events(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Parse every line once into a Parquet event table partitioned by local
    day (bad lines under ``day=__HIVE_DEFAULT_PARTITION__``), with the
    parameters most reports use also stored as their own columns (see
    :mod:`clicksift.plans.stored`); later jobs read only the columns and
    days they need.  Reruns replace the days they touch."""
    path = os.path.join(out_dir, "events")
    events = stored.with_hot_columns(B.with_local_day(B.parse_beacons(beacon_lines(spark, data_dir))))
    text.write_partitioned_table(events, path, ["day"], spread_cols=["ts_ms"])
    return path


def region_report(spark: SparkSession, data_dir: str, out_dir: str,
                  table: str | None = None) -> str:
    """Upsert the regional day counts into a bucketed keyed store, which the
    view ``table`` shows, and return the store.

    The counts are absolute, so a rerun over the same files gives the same
    table.
    """
    return _upsert_regions(spark, beacon_queries.region_daily_report(spark, data_dir), out_dir, table)


def _upsert_regions(spark: SparkSession, counts: DataFrame, out_dir: str, table: str | None) -> str:
    root = os.path.join(out_dir, "region_daily_report")
    version = max(buckets.versions(spark, root), default=-1) + 1
    buckets.upsert(spark, root, counts.select(*REGION_KEY, "events"), REGION_KEY, version)
    if table:
        buckets.publish(spark, root, table)
    return root


def region_report_from_files(spark: SparkSession, line_paths: list[str], ranges_path: str,
                             out_dir: str, table: str | None = None) -> str:
    """The regional report from raw collector text files (one beacon per
    line; the file name is kept), upserted like :func:`region_report`."""
    lines = scan_archive(spark, line_paths)
    located = G.geo_enrich(B.good_events(B.parse_beacons(lines, keys=["en"])),
                           spark.read.parquet(ranges_path))
    return _upsert_regions(spark, T.region_daily_counts(located), out_dir, table)


def content_report(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    path = os.path.join(out_dir, "content_traffic")
    text.write_tab_text(beacon_queries.content_traffic_report(spark, data_dir), path)
    return path


def session_report(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(levels, summary): sessions per level and count / seconds / invalid."""
    lengths = S.session_lengths(beacon_queries.events(spark, data_dir)).cache()
    return S.session_levels(lengths), S.session_summary(lengths)


def auditor_report(spark: SparkSession, data_dir: str, out_dir: str) -> int:
    """Write (day_auditor, items) text part files and return the total."""
    counts = M.auditor_daily_counts(beacon_queries.events(spark, data_dir)).cache()
    text.write_tuple_text(counts.withColumn("day", F.date_format("day", "yyyyMMdd")),
                          os.path.join(out_dir, "auditor_daily"), ["day", "auditor"], "items")
    return M.total_items(counts).first()["total_items"]


def monthly_users(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Distinct (month, user) pairs into a table partitioned by month; a
    rerun overwrites the months it touches instead of appending."""
    path = os.path.join(out_dir, "monthly_users")
    pairs = beacon_queries.monthly_users_load(spark, data_dir)
    text.write_partitioned_table(pairs, path, ["month"], spread_cols=["user_id"])
    return path


def read_monthly_users(spark: SparkSession, path: str) -> DataFrame:
    """Read the monthly users table with ``month`` kept as text (partition
    type inference would turn '202401' into a number)."""
    return spark.read.schema("user_id string, month string").parquet(path)


def shop_tags(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    path = os.path.join(out_dir, "shop_tags")
    text.write_tab_text(side_queries.shop_tag_report(spark, data_dir), path, ["shop_id", "tags"])
    return path


def current_cells(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Resolve the versioned cells and write them as a new table version."""
    root = os.path.join(out_dir, "cells")
    versions = keyed.committed_versions(spark, root)
    latest = C.latest_cells(read_table(spark, data_dir, "auditor_cells"))
    return keyed.write_version(latest, root, (versions[-1] + 1) if versions else 0)


def quality_gate(spark: SparkSession, data_dir: str, out_dir: str, day: str = "2024-01-15") -> None:
    gated = QG.quality_gate(beacon_lines(spark, data_dir), day)
    QG.write_quality_split(gated, os.path.join(out_dir, "gate", "valid"),
                           os.path.join(out_dir, "gate", "quarantine"))


def rejected_lines(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    path = os.path.join(out_dir, "rejected_lines")
    B.rejected_lines(beacon_lines(spark, data_dir)).write.mode("overwrite").parquet(path)
    return path


def routed_events(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    path = os.path.join(out_dir, "routed_events")
    X.write_routed(X.routable_events(beacon_queries.events(spark, data_dir)), path)
    return path


def wide_events(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Wide rows as long-form cells ``(row_key, family, qualifier, value,
    version)`` in a store partitioned by the day that leads each row key.
    A rerun rewrites only the days it exports (dynamic partition
    overwrite), so the store is never rewritten whole and repeated exports
    of the same events leave it unchanged."""
    path = os.path.join(out_dir, "wide_events")
    wide = beacon_queries.wide_event_export(spark, data_dir)
    cells = X.wide_to_cells(wide, F.lit(0).cast("long")).withColumn(
        "day", F.substr("row_key", F.lit(1), F.lit(8)))
    text.write_partitioned_table(cells, path, ["day"], spread_cols=["row_key"])
    return path


def vocabulary_size(spark: SparkSession, data_dir: str) -> int:
    return R.word_counts(read_table(spark, data_dir, "documents"), "text").count()


def events_of_day(spark: SparkSession, events_path: str, day: str) -> DataFrame:
    """Read one day of a stored event table; the day filter prunes folders."""
    return spark.read.parquet(events_path).filter(F.col("day") == F.lit(day).cast("date"))

