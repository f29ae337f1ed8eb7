"""Results do not depend on the session time zone or on partition counts."""

from __future__ import annotations

import contextlib

from clicksift.plans import beacon_queries as Q
from clicksift.plans import side_queries as SQ


@contextlib.contextmanager
def _conf(spark, key, value):
    old = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, old)


def _rows(df):
    return sorted((tuple(str(x) for x in r) for r in df.collect()))


TIME_QUERIES = [Q.region_daily_report, Q.hourly_traffic, Q.event_time_formats, Q.event_calendar,
                Q.session_hourly, Q.late_event_counts, Q.parse_exp_dates]


def test_same_results_in_any_session_time_zone(spark, small_dir):
    base = [_rows(q(spark, small_dir)) for q in TIME_QUERIES]
    for zone in ["America/Los_Angeles"]:
        with _conf(spark, "spark.sql.session.timeZone", zone):
            assert [_rows(q(spark, small_dir)) for q in TIME_QUERIES] == base


def test_same_results_for_any_shuffle_partitions(spark, small_dir):
    queries = [Q.content_traffic_report, Q.page_transitions, SQ.sort_by_key, SQ.zip_by_position,
               SQ.sample_fraction, Q.moderation_item_status]
    base = [_rows(q(spark, small_dir)) for q in queries]
    for n in ["7"]:
        with _conf(spark, "spark.sql.shuffle.partitions", n):
            assert [_rows(q(spark, small_dir)) for q in queries] == base
