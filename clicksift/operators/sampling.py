"""Seeded sampling that does not depend on partitioning.

Each row's fate is a pure function of the seed and the row's values
(a 64-bit hash mapped to [0, 1)), so reruns with another partition count,
executor loss or task retries give the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksift.operators.relational import global_position, scan_position

_TWO_53 = float(1 << 53)


def unit_hash(seed: int, cols: Sequence[Column]) -> Column:
    """A uniform value in [0, 1) from the seed and the given columns."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def sample_fraction(df: DataFrame, fraction: float, seed: int,
                    cols: Sequence[str] | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    cols = list(cols or df.columns)
    return df.filter(unit_hash(seed, [F.col(c) for c in cols]) < fraction)


def random_split_column(df: DataFrame, weights: Sequence[float], seed: int,
                        cols: Sequence[str] | None = None, name: str = "split") -> DataFrame:
    """Label each row with the index of its split; splits are disjoint and
    together hold every row."""
    cols = list(cols or df.columns)
    total = float(sum(weights))
    u = unit_hash(seed, [F.col(c) for c in cols])
    expr = None
    acc = 0.0
    for i, w in enumerate(weights[:-1]):
        acc += w / total
        expr = F.when(u < acc, F.lit(i)) if expr is None else expr.when(u < acc, F.lit(i))
    last = F.lit(len(weights) - 1)
    return df.withColumn(name, (expr.otherwise(last) if expr is not None else last).cast("int"))


def sample_with_replacement(df: DataFrame, n: int, seed: int,
                            order: Sequence[Column] | None = None) -> DataFrame:
    """Exactly ``n`` rows drawn uniformly and independently with replacement.

    Rows get positions 1..N (scan order, or a total ``order`` when the draw
    must not depend on the file layout); draw j picks position
    ``floor(u_j * N) + 1`` with u_j a seeded hash of j.  The draws, a table
    of ``n`` rows, are broadcast against the positioned rows, so the table
    itself is not shuffled unless an order is asked for.
    """
    positioned = (global_position(df, order, name="_pos") if order
                  else scan_position(df, name="_pos"))
    total = df.count()
    if total == 0:
        return df.limit(0)
    spark = df.sparkSession
    draws = spark.range(n).select(
        (F.floor(unit_hash(seed, [F.col("id")]) * F.lit(total)) + 1).cast("long").alias("_pos"))
    return positioned.join(F.broadcast(draws), "_pos").drop("_pos")
