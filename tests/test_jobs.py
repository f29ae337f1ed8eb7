"""Writing jobs: outputs exist, reruns leave them unchanged."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clicksift.plans import beacon_queries, jobs
from clicksift.sinks import buckets, keyed


def _sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_region_report_rerun_is_stable(spark, small_dir, tmp_path):
    out = str(tmp_path)
    store = jobs.region_report(spark, small_dir, out, table="region_report_test")
    a = _sorted_rows(buckets.read_store(spark, store))
    jobs.region_report(spark, small_dir, out, table="region_report_test")
    assert buckets.versions(spark, store) == [0, 1]
    b = _sorted_rows(buckets.read_store(spark, store))
    assert a == b
    assert _sorted_rows(spark.table("region_report_test")) == b
    want = _sorted_rows(beacon_queries.region_daily_report(spark, small_dir).select(
        "day", "country", "province", "events"))
    assert b == want


def test_monthly_users_rerun_overwrites(spark, small_dir, tmp_path):
    out = str(tmp_path)
    path = jobs.monthly_users(spark, small_dir, out)
    jobs.monthly_users(spark, small_dir, out)
    got = jobs.read_monthly_users(spark, path)
    assert got.count() == got.distinct().count()
    want = beacon_queries.monthly_users_load(spark, small_dir)
    assert _sorted_rows(got.select("month", "user_id")) == _sorted_rows(want)


def test_store_events_partitions_by_day(spark, small_dir, tmp_path):
    path = jobs.store_events(spark, small_dir, str(tmp_path))
    stored = spark.read.parquet(path)
    assert stored.count() == spark.read.parquet(os.path.join(small_dir, "beacon_lines.parquet")).count()
    one_day = stored.filter(F.col("parse_error").isNull()).select("day").first()["day"]
    day_rows = jobs.events_of_day(spark, path, str(one_day))
    assert day_rows.count() > 0


def test_auditor_report_total(spark, small_dir, tmp_path):
    total = jobs.auditor_report(spark, small_dir, str(tmp_path))
    counts = beacon_queries.auditor_daily_report(spark, small_dir)
    assert total == (counts.agg(F.sum("items")).first()[0] or 0)
    lines = spark.read.text(os.path.join(str(tmp_path), "auditor_daily")).count()
    assert lines == counts.count()


def test_versions_and_tables(spark, small_dir, tmp_path):
    out = str(tmp_path)
    jobs.current_cells(spark, small_dir, out)
    jobs.current_cells(spark, small_dir, out)
    assert keyed.committed_versions(spark, os.path.join(out, "cells")) == [0, 1]
    jobs.quality_gate(spark, small_dir, out)
    assert spark.read.parquet(os.path.join(out, "gate", "quarantine")).count() > 0
    path = jobs.routed_events(spark, small_dir, out)
    assert any(d.startswith("day=") for d in os.listdir(path))
    wide = jobs.wide_events(spark, small_dir, out)
    first = spark.read.parquet(wide).count()
    jobs.wide_events(spark, small_dir, out)
    stored = spark.read.parquet(wide)
    assert stored.count() == first
    assert stored.select("qualifier").distinct().count() == 15


def test_text_reports_and_summaries(spark, small_dir, tmp_path):
    out = str(tmp_path)
    path = jobs.content_report(spark, small_dir, out)
    assert spark.read.text(path).count() == beacon_queries.content_traffic_report(spark, small_dir).count()
    tags = jobs.shop_tags(spark, small_dir, out)
    for r in spark.read.text(tags).collect():
        shop, listed = r["value"].split("\t")
        assert shop and listed
    levels, summary = jobs.session_report(spark, small_dir)
    row = summary.first()
    assert row["sessions"] == levels.agg(F.sum("sessions")).first()[0]
    rejected = spark.read.parquet(jobs.rejected_lines(spark, small_dir, out))
    assert set(r["parse_error"] for r in rejected.collect()) <= {"format", "time"}
    words = jobs.vocabulary_size(spark, small_dir)
    assert words > 0


def test_region_report_from_text_files(spark, small_dir, tmp_path):
    lines = spark.read.parquet(os.path.join(small_dir, "beacon_lines.parquet")).collect()
    folder = tmp_path / "collector"
    folder.mkdir()
    by_file = {}
    for r in lines:
        by_file.setdefault(r["file_name"], []).append(r["line"])
    for name, rows in by_file.items():
        (folder / name).write_text("\n".join(rows) + "\n", encoding="utf-8")
    path = jobs.region_report_from_files(spark, [str(folder)], os.path.join(small_dir, "ip_city_ranges.parquet"),
                                         str(tmp_path / "out"))
    got = _sorted_rows(buckets.read_store(spark, path))
    want = _sorted_rows(beacon_queries.region_daily_report(spark, small_dir).select(
        "day", "country", "province", "events"))
    assert got == want


def test_reports_from_stored_events_equal_raw(spark, small_dir, tmp_path):
    from clicksift.plans import stored
    path = jobs.store_events(spark, small_dir, str(tmp_path))
    ranges = os.path.join(small_dir, "ip_city_ranges.parquet")
    pairs = [
        (stored.region_daily_report(spark, path, ranges), beacon_queries.region_daily_report(spark, small_dir)),
        (stored.daily_pv_uv(spark, path), beacon_queries.daily_pv_uv(spark, small_dir)),
        (stored.hourly_traffic(spark, path), beacon_queries.hourly_traffic(spark, small_dir)),
        (stored.top_contents_daily(spark, path), beacon_queries.top_contents_daily(spark, small_dir)),
        (stored.session_report(spark, path), beacon_queries.session_report(spark, small_dir)),
        (stored.auditor_daily_report(spark, path), beacon_queries.auditor_daily_report(spark, small_dir)),
        (stored.content_traffic_report(spark, path), beacon_queries.content_traffic_report(spark, small_dir)),
        (stored.events_relative_day(spark, path), beacon_queries.events_relative_day(spark, small_dir)),
        (stored.session_lengths(spark, path), beacon_queries.session_lengths(spark, small_dir)),
        (stored.page_transitions(spark, path), beacon_queries.page_transitions(spark, small_dir)),
        (stored.moderation_item_status(spark, path), beacon_queries.moderation_item_status(spark, small_dir)),
        (stored.monthly_users(spark, path), beacon_queries.monthly_users_load(spark, small_dir)),
        (stored.region_daily_users(spark, path, ranges), beacon_queries.region_daily_users(spark, small_dir)),
    ]
    for got, want in pairs:
        assert _sorted_rows(got.select(*want.columns)) == _sorted_rows(want)


def test_stored_report_scans_only_needed_columns(spark, small_dir, tmp_path):
    import contextlib
    import io
    from clicksift.plans import stored
    path = jobs.store_events(spark, small_dir, str(tmp_path))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        stored.hourly_traffic(spark, path).explain(mode="formatted")
    schema = [line for line in buf.getvalue().splitlines() if line.startswith("ReadSchema")][0]
    assert "params" not in schema and "v_uuid" in schema
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        stored.events_relative_day(spark, path).explain(mode="formatted")
    filters = [line for line in buf.getvalue().splitlines() if line.startswith("PartitionFilters")][0]
    assert "day" in filters and "2024-02-29" in filters
