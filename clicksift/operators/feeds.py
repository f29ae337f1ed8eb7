"""Collector feeds read from any position, in batches of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicksift.operators.beacons import parse_beacons
from clicksift.sinks import buckets

KEY = ["collector", "file_name", "from_pos"]


def with_positions(lines: DataFrame) -> DataFrame:
    """Add ``collector``, ``pos`` and ``from_pos`` to lines with their file name.

    A collector's files form a feed in the order of their names, and ``pos``
    numbers its lines from 0.  ``from_pos`` is the position at which the file
    begins.  The order of the lines within a file is that of their text.
    """
    lines = lines.withColumn("collector", F.regexp_extract("file_name", r"_c(.*)\.log$", 1))
    earlier = Window.partitionBy("collector").orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    files = (lines.groupBy("collector", "file_name").agg(F.count(F.lit(1)).alias("_lines"))
             .select("collector", "file_name", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("from_pos")))
    inside = Window.partitionBy("collector", "file_name").orderBy("line")
    return (lines.withColumn("_place", F.row_number().over(inside)).join(files, ["collector", "file_name"])
            .withColumn("pos", F.col("from_pos") + F.col("_place") - 1).drop("_place"))


def first_positions(positioned: DataFrame, day: str) -> DataFrame:
    """Where each feed begins if it starts with its first file of ``day`` (yyyyMMdd) or later."""
    return (positioned.where(F.substring("file_name", 1, 8) >= day)
            .groupBy("collector").agg(F.min("from_pos").alias("start")))


def read_on(positioned: DataFrame, starts: DataFrame, ledger: str, limit: int) -> bool:
    """Read up to ``limit`` more lines of every feed and enter them in the ledger.

    The ledger is a keyed store with the lines read and the good events of each
    file.  It also tells how far each feed has been read, so both change at the
    same time: whenever the job is stopped, the next call goes on where the last
    whole batch ended.  Returns whether there was anything to read.
    """
    spark = positioned.sparkSession
    done = buckets.read_store(spark, ledger)
    reached = starts.select("collector", F.col("start").alias("next"))
    if done is not None:
        read = done.groupBy("collector").agg(F.max(F.col("from_pos") + F.col("lines")).alias("read"))
        reached = reached.join(read, "collector", "left").select(
            "collector", F.coalesce("read", "next").alias("next"))
    # One row per collector.
    batch = (positioned.join(F.broadcast(reached), "collector")
             .where((F.col("pos") >= F.col("next")) & (F.col("pos") < F.col("next") + limit)))
    counts = (parse_beacons(batch.select(*KEY, "line"), keys=[]).groupBy(*KEY)
              .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("parse_error").isNull()).alias("events"))).persist()
    try:
        if counts.isEmpty():
            return False
        version = max(buckets.versions(spark, ledger), default=-1) + 1
        buckets.add(spark, ledger, counts, KEY, ["lines", "events"], version)
        return True
    finally:
        counts.unpersist()
