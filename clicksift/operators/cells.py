"""Versioned keyed-store cells in long form.

A cell is ``(row_key, family, qualifier, value, version)``; a store keeps
several versions of a cell and readers want the newest.  Resolving the
newest version is an aggregation with partial aggregation per key, so a
hot row key (a busy auditor) costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL_KEY = ["row_key", "family", "qualifier"]


def latest_cells(cells: DataFrame) -> DataFrame:
    """The value and version of the newest version of every cell."""
    return cells.groupBy(*CELL_KEY).agg(
        F.max_by("value", "version").alias("value"), F.max("version").alias("version"))


def upsert_cells(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Put ``updates`` over ``current``: per cell the newest version wins."""
    cols = CELL_KEY + ["value", "version"]
    return latest_cells(current.select(*cols).unionByName(updates.select(*cols)))


def cells_for_day(cells: DataFrame, day: str, family: str = "info") -> DataFrame:
    """Rows whose key holds ``day`` followed later by '_', each with a map
    qualifier -> newest value for one family.  The key test is a plain
    regular expression; a store that keeps key parts as columns can prune
    on them instead."""
    newest = latest_cells(cells.filter(F.col("row_key").rlike(f"{day}.*_")
                                       & (F.col("family") == family)))
    return newest.groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("cells"))


def auditor_leaderboard(cells: DataFrame, day: str, qualifier: str = "person_bc_amt",
                        family: str = "info", total_label: str = "all") -> DataFrame:
    """Review counts of one day per auditor plus a total row, ranked.

    Keys must be exactly ``<auditor>_<day>_review`` (three '_' parts,
    auditor non-empty).  Values are trimmed, read as decimals and truncated
    toward zero; non-numeric values, and those beyond a long, are dropped.  The total is 0 when no
    auditor qualifies.
    """
    parts = F.split(F.col("row_key"), "_", -1)
    # The digits before the point, read as text: a cast to decimal would round.
    number = F.regexp_extract("value", r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*\z", 1)
    whole = F.when(number != "", F.regexp_replace(F.substring_index(number, ".", 1), r"^([+-]?)\z", "0"))
    newest = latest_cells(cells.filter((F.col("family") == family)
                                       & (F.col("qualifier") == qualifier)))
    amounts = (newest.filter((F.size(parts) == 3) & (F.get(parts, 1) == day)
                             & (F.get(parts, 2) == "review") & (F.get(parts, 0) != ""))
               .select(F.get(parts, 0).alias("auditor"),
                       whole.try_cast("long").alias("amount"))
               .filter(F.col("amount").isNotNull()))
    total = amounts.agg(F.lit(total_label).alias("auditor"),
                        F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("amount"))
    board = amounts.unionByName(total)
    # One row per auditor of one day: the ranking window is bounded by the
    # number of auditors, not by the data.
    w = Window.orderBy(F.desc("amount"), F.asc("auditor"))
    return board.withColumn("rank", F.row_number().over(w).cast("int"))
