"""Exact visitor sets that are stored once and merged for any span of days.

Every visitor gets a number, and a day's visitors are a bitmap over these
numbers, cut into pieces of 32,768.  Distinct visitors of a span are the bits
of its days' bitmaps put together, so the raw lines are not read again.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicksift.operators.relational import global_position

#: A piece of a bitmap without a bit.
_EMPTY = bytes(4096)


def _batches(spark: SparkSession, root: str, name: str, before: int | None = None) -> DataFrame | None:
    from clicksift.sinks.keyed import child_dirs

    folder = os.path.join(root, name)
    found = [d for d in child_dirs(spark, folder) if before is None or int(d.split("=")[1]) < before]
    return spark.read.parquet(*[os.path.join(folder, d) for d in found]) if found else None


def store_visitors(visits: DataFrame, root: str, batch: int = 0) -> None:
    """Add a batch of visits (``day``, ``uuid``; repeats are fine) to the store.

    Visitors that are new get the next numbers.  A day may come again in later
    batches.  Storing a batch again replaces it; batches are stored in order.
    """
    spark = visits.sparkSession
    visits = visits.distinct().persist()
    try:
        known, new, first = _batches(spark, root, "numbers", batch), visits.select("uuid").distinct(), 0
        if known is not None:
            first = known.agg(F.max("number")).first()[0]
            first = 0 if first is None else first + 1
            new = new.join(known, "uuid", "left_anti")
        numbered = global_position(new, [F.asc("uuid")], "number").select(
            "uuid", (F.col("number") - 1 + first).alias("number"))
        numbered.write.mode("overwrite").parquet(os.path.join(root, "numbers", f"batch={batch}"))
        sets = (visits.join(_batches(spark, root, "numbers", batch + 1), "uuid")
                .groupBy("day", F.bitmap_bucket_number("number").alias("piece"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("visitors")))
        sets.write.mode("overwrite").parquet(os.path.join(root, "days", f"batch={batch}"))
    finally:
        visits.unpersist()


def rolling_visitors(spark: SparkSession, root: str, spans: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Distinct visitors of the spans of days that end with each day, for every
    day from the first to the last one stored, as ``visitors_<days>d``."""
    sets = (_batches(spark, root, "days").groupBy("day", "piece")
            .agg(F.bitmap_or_agg("visitors").alias("visitors")))
    days = sets.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a IS NOT NULL").select(
        F.explode(F.sequence("a", "b")).alias("day"))
    # Each piece has a row for every day, so that its window moves day by day.
    grid = sets.select("piece").distinct().crossJoin(F.broadcast(days)).join(sets, ["piece", "day"], "left")
    grid = grid.withColumn("visitors", F.coalesce("visitors", F.lit(_EMPTY)))
    along = Window.partitionBy("piece").orderBy("day")
    counts = [F.bitmap_count(F.bitmap_or_agg("visitors").over(along.rowsBetween(1 - span, 0))).alias(f"visitors_{span}d")
              for span in spans]
    return (grid.select("day", *counts).groupBy("day")
            .agg(*[F.sum(f"visitors_{span}d").alias(f"visitors_{span}d") for span in spans]))
