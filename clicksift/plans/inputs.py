"""Shared input steps of the query plans."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clicksift.operators.beacons import good_events, parse_beacons
from clicksift.operators.geo import geo_enrich, prepare_city_ranges
from clicksift.sources.tables import last_change, read_table, table_path


def beacon_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw collector lines."""
    return read_table(spark, data_dir, "beacon_lines")


def parsed_events(spark: SparkSession, data_dir: str, keys=None) -> DataFrame:
    """Every beacon line parsed with the lenient rules; with ``keys`` the
    parameter map holds only those keys (see ``parse_beacons``)."""
    return parse_beacons(beacon_lines(spark, data_dir), keys=keys)


def events(spark: SparkSession, data_dir: str, keys=None) -> DataFrame:
    """Good events (no parse error), repeats kept."""
    return good_events(parsed_events(spark, data_dir, keys))


_LISTINGS: dict[tuple[str, str], tuple] = {}


def city_listing(spark: SparkSession, data_dir: str):
    """The city-range listing of ``data_dir`` (see ``geo.prepare_city_ranges``),
    cached until the table changes: it is a small dimension that every
    located report joins."""
    key = (spark.sparkContext.applicationId, os.path.abspath(data_dir))
    change = last_change(spark, table_path(data_dir, "ip_city_ranges"))
    if key not in _LISTINGS or _LISTINGS[key][0] != change:
        for old in _LISTINGS.pop(key, (None, ()))[1]:
            old.unpersist()
        listed, marks = prepare_city_ranges(read_table(spark, data_dir, "ip_city_ranges"))
        _LISTINGS[key] = (change, (listed.cache(), marks.cache()))
    return _LISTINGS[key][1]


def located_events(spark: SparkSession, data_dir: str, ip_col: str = "ip", keys=None) -> DataFrame:
    """Good events with country, province and city of ``ip_col``."""
    return geo_enrich(events(spark, data_dir, keys), None, ip_col=ip_col,
                      prepared=city_listing(spark, data_dir))
