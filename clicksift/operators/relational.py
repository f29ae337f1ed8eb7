"""Generic relational operators: joins, co-groups, set operations,
positions, top-n and keyed aggregates, written so that no step funnels the
whole table through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksift.session import shared_dir

_INDEX_BITS = 33


def chained_join(sides: Sequence[DataFrame], key: str, how: str) -> DataFrame:
    """Join keyed sides one after another on the column ``key``.

    Joining on the column name makes Spark keep one key column: for a full
    join it is the first non-NULL key of the two sides.
    """
    out = sides[0]
    for side in sides[1:]:
        out = out.join(side, on=key, how=how)
    return out


def cross_with_dimension(df: DataFrame, dim: DataFrame) -> DataFrame:
    """Every pairing of ``df`` rows with rows of a dimension table."""
    return df.crossJoin(dim)


def cogroup(a: DataFrame, b: DataFrame, a_key: str, b_key: str, a_val: str, b_val: str,
            key_name: str, a_name: str, b_name: str) -> DataFrame:
    """Per key of either side, the sorted value lists of both sides (empty
    when a side lacks the key); NULL keys and NULL values are left out."""
    la = (a.filter(F.col(a_key).isNotNull()).groupBy(F.col(a_key).alias(key_name))
          .agg(F.sort_array(F.collect_list(a_val)).alias(a_name)))
    lb = (b.filter(F.col(b_key).isNotNull()).groupBy(F.col(b_key).alias(key_name))
          .agg(F.sort_array(F.collect_list(b_val)).alias(b_name)))
    joined = la.join(lb, key_name, "full")
    a_type = a.schema[a_val].dataType.simpleString()
    b_type = b.schema[b_val].dataType.simpleString()
    return joined.select(
        key_name,
        F.coalesce(F.col(a_name), F.array().cast(f"array<{a_type}>")).alias(a_name),
        F.coalesce(F.col(b_name), F.array().cast(f"array<{b_type}>")).alias(b_name))


def subtract_keep_duplicates(a: DataFrame, b: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows of ``a`` whose values equal no row of ``b`` (NULL equals NULL),
    keeping ``a``'s repeats."""
    bd = b.select(*[F.col(c).alias(f"_b_{c}") for c in cols]).distinct()
    cond = None
    for c in cols:
        term = F.col(c).eqNullSafe(F.col(f"_b_{c}"))
        cond = term if cond is None else cond & term
    return a.join(bd, cond, "left_anti")


def global_position(df: DataFrame, order: Sequence[Column], name: str = "pos") -> DataFrame:
    """Add the 1-based position of each row in a total order.

    The table is range-partitioned and sorted by Spark, and each row is marked
    with its partition and its place there.  The marked rows are kept in the
    shared checkpoint folder: partition sizes and positions must come from
    one and the same partitioning, however the result is read later.  No step
    moves the table into a single task.
    """
    shared_dir(df.sparkSession)
    marked = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    return _add_offsets(marked, name)


def _add_offsets(marked: DataFrame, name: str) -> DataFrame:
    """Positions from the marks of ``monotonically_increasing_id``: the place
    in the partition plus the sizes of the partitions before it."""
    marked = marked.withColumn("_part", F.shiftright("_mid", _INDEX_BITS)).withColumn(
        "_idx", F.col("_mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1)))
    sizes = marked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # One row per partition.
    out = marked.join(F.broadcast(offsets.select("_part", "_off")), "_part")
    return out.withColumn(name, F.col("_off") + F.col("_idx") + 1).drop("_mid", "_part", "_idx", "_off")


def scan_position(df: DataFrame, name: str = "pos") -> DataFrame:
    """Add a 1-based position in scan order without sorting.

    Rows keep their place within each input partition
    (``monotonically_increasing_id``); partition offsets are a running sum
    over one row per partition.  The table is read twice (sizes, then
    positions) but never shuffled, which is cheaper than a global sort when
    any fixed order will do (uniform sampling, for instance).  Meant for a
    table read from storage, whose splits are the same on both reads.
    """
    return _add_offsets(df.withColumn("_mid", F.monotonically_increasing_id()), name)


def first_n(df: DataFrame, order: Sequence[Column], n: int, name: str = "pos") -> DataFrame:
    """The first ``n`` rows in a total order with their 1-based position.

    ``orderBy().limit()`` plans as a per-task top-n followed by a merge of
    at most n rows per task.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def sum_of_bucket_maxima(df: DataFrame, keys: Sequence[str], bucket: Sequence[Column],
                         value: str) -> DataFrame:
    """Per key, the sum over buckets of max(0, largest value in the bucket)."""
    per_bucket = df.groupBy(*keys, *bucket).agg(F.greatest(F.lit(0.0), F.max(value)).alias("_bucket_max"))
    return per_bucket.groupBy(*keys).agg(F.sum("_bucket_max").alias("total"))


def expand_up_to(df: DataFrame, col: str, upper: int, out: str = "v") -> DataFrame:
    """One row per integer from ``col`` up to ``upper``; none when above."""
    return (df.filter(F.col(col) <= upper)
            .withColumn(out, F.explode(F.sequence(F.col(col), F.lit(upper)))))


def zip_by_position(a: DataFrame, a_order: Sequence[Column], b: DataFrame,
                    b_order: Sequence[Column]) -> DataFrame:
    """Pair the i-th row of ``a`` with the i-th row of ``b`` by position."""
    return global_position(a, a_order).join(global_position(b, b_order), "pos")


def word_counts(df: DataFrame, col: str, sep: str = " ") -> DataFrame:
    """Case-sensitive counts of non-empty tokens split on ``sep`` only."""
    words = df.select(F.explode(F.split(F.col(col), _literal_regex(sep), -1)).alias("word"))
    return words.filter(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def _literal_regex(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def first_per_group(df: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The first row of each group in ascending ``order`` (ties broken by
    the remaining columns).  Planned as an aggregate of the minimum struct,
    so a hot group ships one partial row per task."""
    rest = [c for c in df.columns if c not in group and c not in order]
    packed = F.min(F.struct(*[F.col(c) for c in list(order) + rest])).alias("_first")
    return df.groupBy(*group).agg(packed).select(*group, "_first.*")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Distinct rows, also for tables with map columns (maps are compared
    by their key-sorted entries)."""
    maps = [f.name for f in df.schema.fields if f.dataType.typeName() == "map"]
    if not maps:
        return df.distinct()
    keyed = df.withColumns({m: F.array_sort(F.map_entries(m)) for m in maps}).distinct()
    return keyed.withColumns({m: F.map_from_entries(m) for m in maps}).select(*df.columns)


def records_to_map(df: DataFrame, key: str, value: str, out: str = "record") -> DataFrame:
    """Each record as a one-entry map ``{key value: value value}``."""
    return df.select(F.create_map(F.col(key).cast("string"), F.col(value)).alias(out))


def adjacent_pairs(df: DataFrame, group: str, piece: Column, order: Sequence[str]) -> DataFrame:
    """Each row of a group next to the one before it.

    Returns ``group``, ``step`` (the pair's 1-based number in its group) and
    the structs ``before`` and ``after`` with the columns of ``order``, by
    which the rows of a group are sorted.  ``piece`` cuts a group into
    stretches of that order (hours, say): rows are paired within each piece,
    and pieces are linked through one row each, so that a huge group is
    spread over many tasks.
    """
    row = F.struct(*order)
    rows = df.select(group, piece.alias("_piece"), row.alias("after"))
    inside = Window.partitionBy(group, "_piece").orderBy("after")
    along = Window.partitionBy(group).orderBy("_piece")
    pieces = (rows.groupBy(group, "_piece").agg(F.count(F.lit(1)).alias("_n"), F.max("after").alias("_last"))
              .select(group, "_piece", F.lag("_last").over(along).alias("_link"),
                      F.coalesce(F.sum("_n").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
                      .alias("_earlier")))
    paired = rows.withColumns({"_before": F.lag("after").over(inside), "_place": F.row_number().over(inside)})
    return (paired.join(pieces, [group, "_piece"])
            .select(group, (F.col("_earlier") + F.col("_place") - 1).alias("step"),
                    F.coalesce("_before", "_link").alias("before"), "after")
            .where("step > 0"))
