"""Moderation (``e_sx``) events: reviewer workload and item decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicksift.functions.localtime import DEFAULT_OFFSET_HOURS, local_day
from clicksift.operators.beacons import has_param, param
from clicksift.operators.cells import latest_cells

MODERATION_EVENT = "e_sx"
EXCLUDED_PROVIDER = "699004"
REQUIRED_FIELDS = ["bc_status", "bc_person", "is_delete", "cr_cp_id", "c_id"]


def counted_reviews(events: DataFrame, excluded_providers=(EXCLUDED_PROVIDER,)) -> DataFrame:
    """Events that count as a review: all required fields non-NULL, status
    not '0', not deleted, provider not excluded, review flag absent or '1'."""
    cond = F.lit(True)
    for k in REQUIRED_FIELDS:
        cond = cond & param(k).isNotNull()
    flag_ok = ~has_param("is_bc_review") | (param("is_bc_review") == "1")
    cond = (cond & (param("bc_status") != "0") & (param("is_delete") == "0")
            & ~param("cr_cp_id").isin(*excluded_providers) & F.coalesce(flag_ok, F.lit(False)))
    return events.filter(cond)


def auditor_daily_counts(events: DataFrame, offset_hours: float = DEFAULT_OFFSET_HOURS,
                         excluded_providers=(EXCLUDED_PROVIDER,)) -> DataFrame:
    """Distinct items per (local day, auditor)."""
    ev = counted_reviews(events, excluded_providers).select(
        local_day(F.col("ts_ms"), offset_hours).alias("day"),
        param("bc_person").alias("auditor"), param("c_id").alias("_item"))
    return ev.groupBy("day", "auditor").agg(F.count_distinct("_item").alias("items"))


def total_items(counts: DataFrame) -> DataFrame:
    """One row: the sum of items over all (day, auditor) rows."""
    return counts.agg(F.coalesce(F.sum("items"), F.lit(0)).cast("long").alias("total_items"))


def moderation_events(events: DataFrame) -> DataFrame:
    """Moderation events carrying bc_person, bc_status and c_id keys."""
    cond = ((param("en") == MODERATION_EVENT) & has_param("bc_person")
            & has_param("bc_status") & has_param("c_id"))
    return events.filter(F.coalesce(cond, F.lit(False))).select(
        "file_name", "ts_ms", param("bc_person").alias("bc_person"),
        param("bc_status").alias("bc_status"), param("c_id").alias("c_id"))


def item_status(events: DataFrame) -> DataFrame:
    """The newest decision per item: largest time, then largest status, then
    smallest auditor (NULLs last).  ``row_number() = 1`` is planned with a
    per-task group limit before the shuffle, so a busy item ships one row
    per task."""
    ev = events.filter((param("en") == MODERATION_EVENT) & param("c_id").isNotNull()).select(
        param("c_id").alias("c_id"), param("bc_person").alias("bc_person"),
        param("bc_status").alias("bc_status"), "ts_ms")
    w = Window.partitionBy("c_id").orderBy(F.desc("ts_ms"), F.desc_nulls_last("bc_status"),
                                           F.asc_nulls_last("bc_person"))
    return (ev.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
            .select("c_id", "bc_person", "bc_status", "ts_ms"))


def reconcile_totals(counts: DataFrame, cells: DataFrame, family: str = "info",
                     qualifier: str = "person_bc_amt") -> DataFrame:
    """Stored daily totals (cells keyed ``<auditor>_<yyyyMMdd>_review``) beside
    the items counted for the same day and auditor.

    ``status`` is ``missing`` without a cell, ``unreadable`` if its value is no
    number (decimals are cut off), ``uncounted`` without a count, else ``equal``
    or ``different``.
    """
    key = r"(?s)\A(.+)_([0-9]{8})_review\z"
    number = F.regexp_extract("value", r"^\s*([+-]?[0-9]+)(?:\.[0-9]+)?\s*\z", 1)
    stored = (latest_cells(cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier)
                                       & F.col("row_key").rlike(key)))
              .select(F.try_to_date(F.regexp_extract("row_key", key, 2), "yyyyMMdd").alias("day"),
                      F.regexp_extract("row_key", key, 1).alias("auditor"),
                      number.try_cast("long").alias("stored"), F.lit(True).alias("has_cell"))
              .where(F.col("day").isNotNull()))
    status = (F.when(F.col("has_cell").isNull(), "missing").when(F.col("stored").isNull(), "unreadable")
              .when(F.col("counted").isNull(), "uncounted").when(F.col("stored") == F.col("counted"), "equal")
              .otherwise("different"))
    return (stored.join(counts.withColumnRenamed("items", "counted"), ["day", "auditor"], "full")
            .select("day", "auditor", "stored", "counted", status.alias("status")))
