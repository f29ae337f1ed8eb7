"""Event renderings and exports: JSON, pair text, wide rows, routed folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksift.functions.localtime import DEFAULT_OFFSET_HOURS, local_day
from clicksift.operators.beacons import param
from clicksift.sinks.text import spread_by


def sorted_params(params: Column) -> Column:
    """The same map with its entries in ascending key (code point) order."""
    return F.map_from_entries(F.array_sort(F.map_entries(params)))


def params_json(params: Column) -> Column:
    """Compact JSON object of a string map, keys sorted, NULL as null."""
    return F.to_json(sorted_params(params))


def events_to_json(events: DataFrame) -> DataFrame:
    return events.select(params_json(F.col("params")).alias("json"))


def params_pairs(params: Column) -> Column:
    """'(k,v),(k,v)' text in key order; NULL is written null."""
    entries = F.array_sort(F.map_entries(params))
    return F.array_join(F.transform(entries, lambda e: F.concat(
        F.lit("("), e["key"], F.lit(","), F.coalesce(e["value"], F.lit("null")), F.lit(")"))), ",")


def events_to_pairs(events: DataFrame) -> DataFrame:
    return events.select(params_pairs(F.col("params")).alias("pairs"))


def enriched_params(located: DataFrame) -> Column:
    """Parameters plus envelope and location fields (ip, s_time, country,
    province, city), which replace parameters of the same names."""
    extra = F.create_map(
        F.lit("ip"), F.col("ip"), F.lit("s_time"), F.col("ts_ms").cast("string"),
        F.lit("country"), F.col("country"), F.lit("province"), F.col("province"),
        F.lit("city"), F.col("city"))
    own = F.map_filter(F.col("params"), lambda k, v: ~k.isin("ip", "s_time", "country", "province", "city"))
    return F.map_concat(own, extra)


# The fixed wide layout of an exported event: output field -> source.
WIDE_FIELDS = [
    ("api_v", "apiVersion"), ("app_id", "appId"), ("c_time", "visitTime"),
    ("ch_id", "clientChannel"), ("city", None), ("province", None), ("country", None),
    ("en", "en"), ("ip", None), ("net_t", "netType"), ("pl", "clientType"),
    ("s_time", None), ("user_id", "userId"), ("uuid", "uuid"), ("ver", "clientVersion"),
]


def wide_events(located: DataFrame, default: str = "",
                offset_hours: float = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Fixed 16-field rows (row key plus 15 fields) from located events.

    The row key is ``<local yyyyMMdd>_<uuid>_<hash>`` where the hash covers
    the source file, time, address and parameters, so a re-export of the same
    events writes the same keys (idempotent) and the day leads the key for
    range scans.  A line that was sent again into its file is one event.
    """
    day = F.date_format(local_day(F.col("ts_ms"), offset_hours), "yyyyMMdd")
    uuid = F.coalesce(param("uuid"), F.lit(default))
    h = F.lower(F.hex(F.xxhash64("file_name", "ts_ms", "ip", F.array_sort(F.map_entries("params")))))
    row_key = F.concat_ws("_", day, uuid, h)
    cols = [row_key.alias("rowKey")]
    for out, src in WIDE_FIELDS:
        if src is not None:
            cols.append(F.coalesce(param(src), F.lit(default)).alias(out))
        elif out == "s_time":
            cols.append(F.col("ts_ms").cast("string").alias(out))
        else:
            cols.append(F.coalesce(F.col(out), F.lit(default)).alias(out))
    return located.select(*cols).dropDuplicates(["rowKey"])


def wide_to_cells(wide: DataFrame, version: Column, family: str = "info") -> DataFrame:
    """Long-form cells ``(row_key, family, qualifier, value, version)``."""
    fields = [c for c in wide.columns if c != "rowKey"]
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("qualifier"), F.col(c).alias("value"))
                                  for c in fields]))
    return wide.select(F.col("rowKey").alias("row_key"), stacked.alias("_c"), version.alias("version")).select(
        "row_key", F.lit(family).alias("family"), "_c.qualifier", "_c.value", "version")


def routable_events(events: DataFrame, offset_hours: float = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Events with their route (local day, event type); NULL types dropped."""
    return (events.select("file_name", "ts_ms", local_day(F.col("ts_ms"), offset_hours).alias("day"),
                          param("en").alias("en"))
            .filter(F.col("en").isNotNull()))


def write_routed(df: DataFrame, path: str, route_cols=("day", "en"), spread_cols=("ts_ms",)) -> None:
    """One folder per route value.  Each task writes few folders, and a hot
    route (most events are page views) is split over several tasks."""
    (spread_by(df, list(route_cols), list(spread_cols)).write.mode("overwrite")
     .partitionBy(*route_cols).parquet(path))
