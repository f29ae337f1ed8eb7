"""Helpers that keep large groups spread over many tasks."""

from __future__ import annotations

import ctypes
import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicksift.session import shared_dir


def saved(rows: DataFrame) -> DataFrame:
    """``rows`` computed once and kept in the cluster's shared checkpoint
    folder, so that later steps survive the loss of an executor."""
    shared_dir(rows.sparkSession)
    return rows.checkpoint()


def small_batches() -> None:
    """Hand rows to Python workers a few megabytes at a time.

    Texts differ so much in length that a fixed number of them has no bound.
    The setting holds for the session from now on.
    """
    SparkSession.active().conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))


def released(results: Iterator) -> Iterator:
    """``results`` of a task; then what it no longer needs goes back to the system.

    Python workers live on for later jobs, and the memory that they only keep
    in reserve would add up from job to job.
    """
    import pyarrow

    yield from results
    pyarrow.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)


def join_side(rows: DataFrame, most: int = 500_000) -> DataFrame:
    """``rows`` for one side of a join, computed once: sent to all tasks if
    there are at most ``most`` (of a few short columns), else shuffled."""
    rows = saved(rows)
    return F.broadcast(rows) if rows.count() <= most else rows


def hash_fraction(*columns: Column) -> Column:
    """A reproducible pseudo-random number in [0, 1) made from the columns."""
    return (F.xxhash64(*columns).cast("double") / F.lit(2.0**64) + F.lit(0.5)) % F.lit(1.0)


def earlier_totals(rows: DataFrame, group: str, position: Column, order: Sequence[str | Column],
                   value: str, name: str, row_count: int) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group.

    ``position`` spreads the rows evenly over [0, 1) and leads their order;
    ``order`` settles ties.  Each group is cut into ranges of ``position``,
    summed within each range and then over the ranges, so that neither step
    brings more than about the square root of ``row_count`` rows of a group
    together.  ``group`` holds no nulls; rows equal in all of ``order`` may
    take each other's place.
    """
    ranges = max(1, math.isqrt(row_count))
    rows = rows.withColumn("_range", F.floor(position * ranges).cast("int"))
    inside = Window.partitionBy(group, "_range").orderBy(*order)
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(group, "_range").agg(F.sum(value).alias("_total"))
               .select(group, "_range", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset")))
    summed = rows.withColumn(
        "_inside", F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col(value))
    return (summed.join(offsets, [group, "_range"])
            .withColumn(name, F.col("_offset") + F.col("_inside"))
            .drop("_range", "_offset", "_inside"))


def meeting_groups(rows: DataFrame, keys: Sequence[str], item: str, block: int) -> DataFrame:
    """Deal the rows of each key into groups of bounded size in which every
    two rows of the key meet at least once.

    Keys with a single row are left out.  A key with more than ``block``
    rows is cut into blocks, and every two blocks form a group of their own.
    Adds the columns ``_left`` and ``_right``, which with ``keys`` name the
    group, ``_block``, and ``_home``: true in exactly one of the groups in
    which the rows of a block meet each other.
    """
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("_rows")).where("_rows > 1")
    blocks = F.ceil(F.col("_rows") / block).cast("int")
    dealt = (rows.join(sizes, list(keys)).withColumn("_blocks", blocks)
             .withColumn("_block", F.pmod(F.xxhash64(item, F.lit("block")), F.col("_blocks")).cast("int")))
    others = F.filter(F.sequence(F.lit(0), F.col("_blocks") - 1),
                      lambda j: (F.col("_blocks") == 1) | (j != F.col("_block")))
    return (dealt.withColumn("_other", F.explode(others))
            .withColumn("_left", F.least("_block", "_other"))
            .withColumn("_right", F.greatest("_block", "_other"))
            .withColumn("_home", F.col("_other") == F.pmod(F.col("_block") + 1, F.col("_blocks")))
            .drop("_rows", "_blocks", "_other"))
