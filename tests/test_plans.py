"""Physical plan checks: pruned scans, hash joins for range lookups, no
nested-loop joins, per-group limits before shuffles."""

from __future__ import annotations

import contextlib
import io

from clicksift.plans import beacon_queries as Q
from clicksift.plans import side_queries as SQ


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_range_join_is_a_hash_join(spark, small_dir):
    plan = _plan(Q.geo_enrich_events(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    assert "NestedLoopJoin" not in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(SQ.count_per_key(spark, small_dir))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas == ["ReadSchema: struct<l_suppkey:bigint>"]
    plan = _plan(Q.hourly_traffic(spark, small_dir))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas == ["ReadSchema: struct<line:string>"]


def test_top_k_limits_groups_before_the_shuffle(spark, small_dir):
    plan = _plan(Q.moderation_item_status(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_set_queries_use_hash_joins(spark, small_dir):
    for df in (Q.new_visitors(spark, small_dir), Q.returning_visitors(spark, small_dir)):
        plan = _plan(df)
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
