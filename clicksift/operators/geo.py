"""IPv4 range lookups as bucketed equi-joins.

Spark plans a bare ``BETWEEN`` join as a nested loop.  Here every range is
listed once per /16 prefix it touches (per /24 prefix inside /16s crowded
with ranges, such as carrier pools), and events join on
``(key, start <= ip <= end)``: an equi-join on the key with a range check
among the few candidates of the matched bucket.  The listing is bounded by
a fixed multiple of the range count plus the 65,536 /16 prefixes.

The listing is broadcast when that bound is proven below a limit; beyond
it the join shuffles on the key and adaptive execution splits a hot key
(one carrier gateway can carry a tenth of all events).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksift.functions.ipv4 import ipv4_to_long

UNKNOWN = "unknown"
PREFIX_BITS = 16
# A /16 with more ranges than this is listed by /24 prefix instead.
DENSE_RANGES_PER_PREFIX = 32
# Bit that tells /24 keys apart from /16 keys in the join key.
DENSE_TAG = 1 << 40
# Broadcast the listed range dimension only when it has at most this many rows.
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast_check(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most
    ``max_rows + 1`` rows of a dimension, never a fact table."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``."""
    return F.broadcast(df) if bounded_broadcast_check(df, max_rows) else df


def contiguous_range_starts(ranges: DataFrame, end_col: str = "ip_end") -> DataFrame:
    """Add ``ip_start`` to ranges that store only their end.

    Range i covers (end of range i-1, end of range i]; the first starts at
    0.  The previous end is found within the /16 bucket of each end; the
    first range of a bucket takes the largest end of all earlier buckets,
    computed over one row per bucket (at most 65,536 rows), so no step
    orders the whole table in one task.
    """
    bucket = F.shiftrightunsigned(F.col(end_col), PREFIX_BITS)
    with_bucket = ranges.withColumn("_bucket", bucket)
    in_bucket = with_bucket.withColumn(
        "_prev_in_bucket", F.lag(end_col).over(Window.partitionBy("_bucket").orderBy(end_col)))
    per_bucket = (with_bucket.groupBy("_bucket").agg(F.max(end_col).alias("_bucket_max"))
                  .withColumn("_prev_bucket_max", F.max("_bucket_max").over(
                      Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
                  .select("_bucket", "_prev_bucket_max"))
    joined = in_bucket.join(F.broadcast(per_bucket), "_bucket", "left")
    start = F.coalesce(F.col("_prev_in_bucket"), F.col("_prev_bucket_max"), F.lit(-1)) + 1
    return joined.withColumn("ip_start", start).drop("_bucket", "_prev_in_bucket", "_prev_bucket_max")


def list_by_prefix(ranges: DataFrame, start_col: str = "ip_start", end_col: str = "ip_end") -> DataFrame:
    """One row per (range, /16 prefix it touches), prefix in ``_prefix``."""
    return ranges.withColumn("_prefix", F.explode(F.sequence(
        F.shiftrightunsigned(F.col(start_col), PREFIX_BITS),
        F.shiftrightunsigned(F.col(end_col), PREFIX_BITS))))


def list_by_key(ranges: DataFrame, dense_limit: int = DENSE_RANGES_PER_PREFIX,
                start_col: str = "ip_start", end_col: str = "ip_end"):
    """Ranges listed under a join key ``_key``, and the dense prefixes.

    The key is the /16 prefix, or, inside a dense /16 (one where more than
    ``dense_limit`` ranges end, as in carrier address pools), the /24 prefix
    tagged with bit 40.  An event then compares its address with a handful
    of candidate ranges instead of every range of a crowded /16.  Density
    is counted from the range ends alone (one aggregation of the stored
    table), and the listing is one pass: each (range, /16) row explodes
    into its /24 keys only where the /16 is dense.  Rows are at most
    (1 + 256 / dense_limit) times the range count plus 65,536.
    Returns ``(listing, marks)``; ``marks`` holds one row per dense /16
    (``_dense_prefix``) for the event side's key choice.
    """
    marks = (ranges.groupBy(F.shiftrightunsigned(F.col(end_col), PREFIX_BITS).alias("_dense_prefix"))
             .agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > dense_limit)
             .select("_dense_prefix"))
    by16 = list_by_prefix(ranges, start_col, end_col)
    # At most one mark per /16 (65,536 rows): a bounded broadcast.
    flagged = by16.join(F.broadcast(marks), by16["_prefix"] == marks["_dense_prefix"], "left")
    base = F.shiftleft(F.col("_prefix"), PREFIX_BITS)
    low = F.shiftrightunsigned(F.greatest(F.col(start_col), base), 8)
    high = F.shiftrightunsigned(F.least(F.col(end_col), base + 65535), 8)
    fine = F.transform(F.sequence(low, high), lambda k: k.bitwiseOR(F.lit(DENSE_TAG)))
    keys = F.when(F.col("_dense_prefix").isNotNull(), fine).otherwise(F.array(F.col("_prefix")))
    listed = flagged.withColumn("_key", F.explode(keys)).drop("_prefix", "_dense_prefix")
    return listed, marks


def _event_key(ip_num: Column, dense_mark: Column) -> Column:
    return F.when(dense_mark.isNotNull(),
                  F.shiftrightunsigned(ip_num, 8).bitwiseOR(F.lit(DENSE_TAG))).otherwise(
        F.shiftrightunsigned(ip_num, PREFIX_BITS))


def listed_rows_bounded(ranges: DataFrame, max_rows: int,
                        dense_limit: int = DENSE_RANGES_PER_PREFIX) -> bool:
    """True when the keyed listing of disjoint ``ranges`` has at most
    ``max_rows`` rows, checked on the stored range table (one bounded scan)
    without building the listing: rows <= (1 + 256 / dense_limit) *
    (ranges + 65,536)."""
    factor = 1.0 + 256.0 / dense_limit
    budget = int(max_rows / factor) - (1 << (32 - PREFIX_BITS))
    return budget >= 0 and ranges.limit(budget + 1).count() <= budget


def range_join(events: DataFrame, listing, ip_num: Column,
               payload: list[str], start_col: str = "ip_start", end_col: str = "ip_end",
               broadcast: bool = True) -> DataFrame:
    """Left-join each event to the range holding ``ip_num`` (NULL payload on
    a miss).  ``listing`` is the pair returned by :func:`list_by_key`;
    ``broadcast`` must only be set when its size is known to be bounded
    (see :func:`listed_rows_bounded`).  When broadcast, both joins are
    map-side: the dense-prefix marks (at most 65,536 rows) and the listing.
    """
    listed, marks = listing
    dim = listed.select(
        F.col("_key").alias("_r_key"), F.col(start_col).alias("_r_start"),
        F.col(end_col).alias("_r_end"), *payload)
    if broadcast:
        dim = F.broadcast(dim)
    ev = events.withColumn("_ipn", ip_num)
    ev = ev.join(F.broadcast(marks),
                 F.shiftrightunsigned(ev["_ipn"], PREFIX_BITS) == marks["_dense_prefix"], "left")
    ev = ev.withColumn("_k", _event_key(F.col("_ipn"), F.col("_dense_prefix"))).drop("_dense_prefix")
    cond = ((F.col("_k") == F.col("_r_key"))
            & (F.col("_ipn") >= F.col("_r_start")) & (F.col("_ipn") <= F.col("_r_end")))
    return ev.join(dim, cond, "left").drop("_k", "_r_key", "_r_start", "_r_end")


def prepare_city_ranges(ranges: DataFrame):
    """City ranges listed by join key (see :func:`list_by_key`), ready for
    :func:`geo_enrich`."""
    return list_by_key(contiguous_range_starts(
        ranges.select("ip_end", "country", "province", "city")))


def geo_enrich(events: DataFrame, city_ranges: DataFrame, ip_col: str = "ip",
               unknown: str = UNKNOWN, prepared=None,
               broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Add ``country``, ``province`` and ``city`` for the address in ``ip_col``.

    An invalid or NULL address, and an empty name, give ``unknown``.
    ``prepared`` may hold the output of :func:`prepare_city_ranges` to
    reuse it across jobs (a stream re-joins it every batch).
    """
    if prepared is not None:
        listed = prepared
        small = bounded_broadcast_check(prepared[0], broadcast_rows)
    else:
        listed = prepare_city_ranges(city_ranges)
        small = listed_rows_bounded(city_ranges, broadcast_rows)
    joined = range_join(events, listed, ipv4_to_long(F.col(ip_col)),
                        ["country", "province", "city"], broadcast=small)
    names = {c: F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit(unknown)) for c in
             ["country", "province", "city"]}
    return joined.withColumns(names).drop("_ipn")


def range_lookup(ips: DataFrame, ranges: DataFrame, ip_num_col: str, payload: list[str],
                 broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Look addresses up in inclusive ``[ip_start, ip_end]`` ranges that may
    leave gaps; a miss leaves the payload NULL."""
    listed = list_by_key(ranges.select("ip_start", "ip_end", *payload))
    return range_join(ips, listed, F.col(ip_num_col), payload,
                      broadcast=listed_rows_bounded(ranges, broadcast_rows)).drop("_ipn")
