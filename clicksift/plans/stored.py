"""Reports over a stored event table instead of raw lines.

At scale the lines are parsed once (``jobs.store_events``) into a table
partitioned by local day.  The parameters most reports use are stored
twice more as plain columns: ``v_<key>`` (the value) and ``h_<key>``
(whether the key was present, since a present key may hold NULL).  A
report then scans only those narrow columns, and a day filter prunes
folders; the full ``params`` map is read only by reports that need keys
outside this list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksift.operators import beacons as B
from clicksift.operators import geo as G
from clicksift.operators import moderation as M
from clicksift.operators import sessions as S
from clicksift.operators import traffic as T

# Parameters stored as their own columns.
HOT_KEYS = ["en", "uuid", "sessionId", "contId", "appId", "userId", "bc_person", "bc_status",
            "c_id", "is_delete", "cr_cp_id", "is_bc_review", "clientIp"]
BASE_COLUMNS = ["file_name", "ip", "ts_ms", "ts", "parse_error"]


def with_hot_columns(events: DataFrame, keys: list[str] = HOT_KEYS) -> DataFrame:
    cols = {}
    for k in keys:
        cols[f"v_{k}"] = B.param(k)
        cols[f"h_{k}"] = F.coalesce(B.has_param(k), F.lit(False))
    return events.withColumns(cols)


def _narrow_params(keys: list[str]) -> Column:
    maps = [F.when(F.col(f"h_{k}"), F.create_map(F.lit(k), F.col(f"v_{k}")))
            .otherwise(F.create_map().cast("map<string,string>")) for k in keys]
    if not maps:
        return F.create_map().cast("map<string,string>")
    return maps[0] if len(maps) == 1 else F.map_concat(*maps)


def events_from_store(spark: SparkSession, path: str, keys: list[str],
                      days: tuple[str, str] | None = None) -> DataFrame:
    """Good stored events with a ``params`` map holding ``keys`` only.

    Keys outside :data:`HOT_KEYS` are read from the stored full map.
    ``days`` = (first, last) restricts the scan to those day folders.
    """
    df = spark.read.parquet(path)
    if days is not None:
        df = df.filter(F.col("day").between(F.lit(days[0]).cast("date"), F.lit(days[1]).cast("date")))
    hot = [k for k in keys if k in HOT_KEYS]
    cold = [k for k in keys if k not in HOT_KEYS]
    params = _narrow_params(hot)
    if cold:
        cold_map = F.map_filter(F.col("params"), lambda k, v: k.isin(*cold))
        params = F.map_concat(params, cold_map) if hot else cold_map
    good = df.filter(F.col("parse_error").isNull())
    return good.select(*BASE_COLUMNS, params.alias("params"))


def region_daily_report(spark: SparkSession, events_path: str, ranges_path: str) -> DataFrame:
    ev = events_from_store(spark, events_path, ["en"])
    return T.region_daily_counts(G.geo_enrich(ev, spark.read.parquet(ranges_path)))


def daily_pv_uv(spark: SparkSession, events_path: str) -> DataFrame:
    return T.daily_pv_uv(events_from_store(spark, events_path, ["en", "appId", "uuid"]))


def hourly_traffic(spark: SparkSession, events_path: str) -> DataFrame:
    return T.hourly_traffic(events_from_store(spark, events_path, ["uuid"]))


def top_contents_daily(spark: SparkSession, events_path: str) -> DataFrame:
    return T.top_contents_daily(events_from_store(spark, events_path, ["en", "contId"]))


def session_report(spark: SparkSession, events_path: str) -> DataFrame:
    return S.session_levels(S.session_lengths(events_from_store(spark, events_path, ["sessionId"])))


def auditor_daily_report(spark: SparkSession, events_path: str) -> DataFrame:
    keys = M.REQUIRED_FIELDS + ["is_bc_review"]
    return M.auditor_daily_counts(events_from_store(spark, events_path, keys))


def content_traffic_report(spark: SparkSession, events_path: str) -> DataFrame:
    keys = sorted(set([k for k in T.CONTENT_KEY if k != "day"] + T.CONTENT_REQUIRED + ["uuid"]))
    return T.content_traffic(events_from_store(spark, events_path, keys))


def events_relative_day(spark: SparkSession, events_path: str, as_of: str = "2024-03-01",
                        offset: int = -1) -> DataFrame:
    """Events of the local day ``as_of + offset``; only that day's folder is
    read (partition pruning on ``day``)."""
    target = (dt.date.fromisoformat(as_of) + dt.timedelta(days=offset)).isoformat()
    ev = events_from_store(spark, events_path, ["en"], days=(target, target))
    return ev.select("file_name", "ts_ms", B.param("en").alias("en"))


def session_lengths(spark: SparkSession, events_path: str) -> DataFrame:
    return S.session_lengths(events_from_store(spark, events_path, ["sessionId"]))


def page_transitions(spark: SparkSession, events_path: str) -> DataFrame:
    return S.page_transitions(events_from_store(spark, events_path, ["sessionId", "en", "contId"]))


def moderation_item_status(spark: SparkSession, events_path: str) -> DataFrame:
    return M.item_status(events_from_store(spark, events_path, ["en", "c_id", "bc_person", "bc_status"]))


def monthly_users(spark: SparkSession, events_path: str) -> DataFrame:
    uid = B.param("userId")
    return (events_from_store(spark, events_path, ["userId"]).filter(uid.isNotNull() & (uid != ""))
            .select(F.substr("file_name", F.lit(1), F.lit(6)).alias("month"), uid.alias("user_id"))
            .distinct())


def region_daily_users(spark: SparkSession, events_path: str, ranges_path: str) -> DataFrame:
    ev = events_from_store(spark, events_path, ["en", "uuid"])
    return T.region_daily_users(G.geo_enrich(ev, spark.read.parquet(ranges_path)))
