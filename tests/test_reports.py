"""Beacon reports against plain Python computations over the same lines.

The lines are parsed with the plain rules of ``plain_parsing`` and each
report is recomputed with dicts and sets, then compared with Spark.
"""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import pytest

from clicksift.operators import sessions
from clicksift.operators.export import write_routed
from clicksift.plans import beacon_queries as Q
from tests import plain_parsing as plain

LOCAL = dt.timezone(dt.timedelta(hours=8))


@pytest.fixture(scope="module")
def plain_events(spark, odd_dir):
    rows = spark.read.parquet(os.path.join(odd_dir, "beacon_lines.parquet")).collect()
    out = []
    for r in rows:
        p = plain.parse_lenient(r["line"])
        if p["parse_error"] is None:
            p["file_name"] = r["file_name"]
            out.append(p)
    return out


def _day(ts_ms):
    return plain.local_day(ts_ms)


def _hour(ts_ms):
    return dt.datetime.fromtimestamp(ts_ms / 1000, LOCAL).hour


def _as_dict(df, keys, values):
    out = {}
    for r in df.collect():
        k = tuple(r[c] for c in keys)
        assert k not in out, k
        out[k] = tuple(r[c] for c in values) if len(values) > 1 else r[values[0]]
    return out


def test_daily_pv_uv(spark, odd_dir, plain_events):
    pv = collections.Counter()
    uv = collections.defaultdict(set)
    for e in plain_events:
        if e["params"].get("en") == "e_pv":
            k = (_day(e["ts_ms"]), e["params"].get("appId"))
            pv[k] += 1
            if e["params"].get("uuid") is not None:
                uv[k].add(e["params"]["uuid"])
    want = {k: (pv[k], len(uv[k])) for k in pv}
    assert _as_dict(Q.daily_pv_uv(spark, odd_dir), ["day", "app_id"], ["pv", "uv"]) == want


def test_hourly_traffic(spark, odd_dir, plain_events):
    ev = collections.Counter()
    vis = collections.defaultdict(set)
    for e in plain_events:
        k = (_day(e["ts_ms"]), _hour(e["ts_ms"]))
        ev[k] += 1
        if e["params"].get("uuid") is not None:
            vis[k].add(e["params"]["uuid"])
    want = {k: (ev[k], len(vis[k])) for k in ev}
    assert _as_dict(Q.hourly_traffic(spark, odd_dir), ["day", "hour"], ["events", "visitors"]) == want


def _sessions(plain_events):
    s = collections.defaultdict(list)
    for e in plain_events:
        sid = e["params"].get("sessionId")
        if sid:
            s[sid].append(e)
    return s


def test_session_lengths_levels_summary(spark, odd_dir, plain_events):
    sessions = _sessions(plain_events)
    want = {}
    for sid, evs in sessions.items():
        ts = [e["ts_ms"] for e in evs]
        want[(sid,)] = (len(evs), min(ts), max(ts) - min(ts))
    got = _as_dict(Q.session_lengths(spark, odd_dir), ["session_id"], ["events", "start_ms", "length_ms"])
    assert got == want
    bounds = [("A", 5000), ("B", 11000), ("C", 31000), ("D", 60000), ("E", 180000), ("F", 360000)]
    levels = collections.Counter()
    for _, _, length in want.values():
        levels[next((n for n, b in bounds if length < b), "G")] += 1
    assert _as_dict(Q.session_report(spark, odd_dir), ["level"], ["sessions"]) == {(k,): v for k, v in levels.items()}
    row = Q.session_summary(spark, odd_dir).collect()[0]
    assert row["sessions"] == len(want)
    assert math.isclose(row["total_seconds"], sum(v[2] for v in want.values()) / 1000.0)
    assert row["invalid"] == sum(1 for v in want.values() if v[2] < 1000)


def test_session_hourly(spark, odd_dir, plain_events):
    pieces = collections.defaultdict(list)
    for sid, evs in _sessions(plain_events).items():
        for e in evs:
            pieces[(sid, _day(e["ts_ms"]), _hour(e["ts_ms"]))].append(e["ts_ms"])
    agg = collections.defaultdict(lambda: [0, 0, 0])
    for (sid, d, h), ts in pieces.items():
        length = max(ts) - min(ts)
        a = agg[(d, h)]
        a[0] += 1
        a[1] += length
        a[2] += length < 1000
    want = {k: tuple(v) for k, v in agg.items()}
    assert _as_dict(Q.session_hourly(spark, odd_dir), ["day", "hour"], ["sessions", "length_ms", "invalid"]) == want


def _content_sessions(plain_events):
    out = collections.defaultdict(list)
    for sid, evs in _sessions(plain_events).items():
        for e in evs:
            if e["params"].get("en") in ("e_pv", "live") and e["params"].get("contId") is not None:
                out[sid].append((e["ts_ms"], e["params"]["contId"]))
    return out


def test_page_transitions_and_landing(spark, odd_dir, plain_events):
    trans = collections.Counter()
    landing = collections.Counter()
    for sid, views in _content_sessions(plain_events).items():
        views.sort()
        landing[views[0][1]] += 1
        for a, b in zip(views, views[1:]):
            trans[(a[1], b[1])] += 1
    assert _as_dict(Q.page_transitions(spark, odd_dir), ["from_cont", "to_cont"], ["transitions"]) == dict(trans)
    assert _as_dict(Q.session_landing_pages(spark, odd_dir), ["cont_id"], ["sessions"]) == {
        (k,): v for k, v in landing.items()}


def test_auditor_daily_report(spark, odd_dir, plain_events):
    items = collections.defaultdict(set)
    for e in plain_events:
        p = e["params"]
        if any(p.get(k) is None for k in ["bc_status", "bc_person", "is_delete", "cr_cp_id", "c_id"]):
            continue
        if p["bc_status"] == "0" or p["is_delete"] != "0" or p["cr_cp_id"] == "699004":
            continue
        if "is_bc_review" in p and p["is_bc_review"] != "1":
            continue
        items[(_day(e["ts_ms"]), p["bc_person"])].add(p["c_id"])
    want = {k: len(v) for k, v in items.items()}
    assert _as_dict(Q.auditor_daily_report(spark, odd_dir), ["day", "auditor"], ["items"]) == want


def test_moderation_item_status(spark, odd_dir, plain_events):
    best = {}
    for e in plain_events:
        p = e["params"]
        if p.get("en") != "e_sx" or p.get("c_id") is None:
            continue
        cand = (e["ts_ms"], p.get("bc_status"), p.get("bc_person"))
        cur = best.get(p["c_id"])

        def better(a, b):
            if a[0] != b[0]:
                return a[0] > b[0]
            if a[1] != b[1]:
                return b[1] is None or (a[1] is not None and a[1] > b[1])
            if a[2] != b[2]:
                return b[2] is None or (a[2] is not None and a[2] < b[2])
            return False
        if cur is None or better(cand, cur):
            best[p["c_id"]] = cand
    want = {(k,): (v[2], v[1], v[0]) for k, v in best.items()}
    got = _as_dict(Q.moderation_item_status(spark, odd_dir), ["c_id"], ["bc_person", "bc_status", "ts_ms"])
    assert got == want


def test_content_traffic(spark, odd_dir, plain_events):
    dims = ["appId", "clientType", "clientChannel", "clientVersion", "day", "menuId", "menuName", "areaId",
            "areaName", "contId", "contName", "srcContId", "srcContType", "srcContName"]
    agg = collections.defaultdict(lambda: [0, set(), set()])
    for e in plain_events:
        p = e["params"]
        if not all(k in p for k in ["contId", "contName", "srcContType", "srcContId", "picMaker"]):
            continue
        key = tuple(_day(e["ts_ms"]) if d == "day" else (p.get(d) if p.get(d) is not None else " ")
                    for d in dims)
        a = agg[key]
        a[0] += 1
        if e["ip"] is not None:
            a[1].add(e["ip"])
        if p.get("uuid") is not None:
            a[2].add(p["uuid"])
    want = {k: (v[0], len(v[1]), len(v[2])) for k, v in agg.items()}
    assert _as_dict(Q.content_traffic_report(spark, odd_dir), dims, ["pv", "ips", "uv"]) == want


def test_visitor_sets(spark, odd_dir, plain_events):
    def month(e):
        return _day(e["ts_ms"]).strftime("%Y-%m")
    jan = [e["params"].get("uuid") for e in plain_events if month(e) == "2024-01"]
    feb = [e["params"].get("uuid") for e in plain_events if month(e) == "2024-02"]
    feb_pv = [e["params"].get("uuid") for e in plain_events
              if month(e) == "2024-02" and e["params"].get("en") == "e_pv"]
    got_union = sorted((r["uuid"], r["month"]) for r in Q.union_all_visitors(spark, odd_dir).collect())
    want_union = sorted([(u, "2024-01") for u in jan if u is not None] + [(u, "2024-02") for u in feb if u is not None])
    assert got_union == want_union
    got_ret = sorted(r["uuid"] for r in Q.returning_visitors(spark, odd_dir).collect())
    assert got_ret == sorted({u for u in jan if u is not None} & {u for u in feb if u is not None})
    jan_set = set(jan)
    want_new = sorted((u for u in feb_pv if u not in jan_set), key=lambda x: (x is None, x or ""))
    got_new = sorted((r["uuid"] for r in Q.new_visitors(spark, odd_dir).collect()), key=lambda x: (x is None, x or ""))
    assert got_new == want_new


def test_top_contents_and_late_events(spark, odd_dir, plain_events):
    views = collections.Counter()
    for e in plain_events:
        if e["params"].get("en") in ("e_pv", "live") and e["params"].get("contId") is not None:
            views[(_day(e["ts_ms"]), e["params"]["contId"])] += 1
    per_day = collections.defaultdict(list)
    for (d, c), n in views.items():
        per_day[d].append((-n, c))
    want = {}
    for d, lst in per_day.items():
        for rank, (neg, c) in enumerate(sorted(lst)[:10], start=1):
            want[(d, c)] = (rank, -neg)
    assert _as_dict(Q.top_contents_daily(spark, odd_dir), ["day", "cont_id"], ["rank", "views"]) == want
    late = collections.defaultdict(lambda: [0, 0, 0])
    for e in plain_events:
        d = _day(e["ts_ms"])
        arrival = dt.datetime.strptime(e["file_name"][:8], "%Y%m%d").date()
        a = late[d]
        a[0] += 1
        a[1] += arrival > d
        a[2] = max(a[2], (arrival - d).days)
    assert _as_dict(Q.late_event_counts(spark, odd_dir), ["day"], ["events", "late", "max_days_late"]) == {
        (k,): tuple(v) for k, v in late.items()}


def test_event_width_and_kinds(spark, odd_dir, plain_events):
    width = collections.Counter((e["params"].get("en"), len(e["params"]) + 5) for e in plain_events)
    assert _as_dict(Q.event_width_profile(spark, odd_dir), ["en", "width"], ["events"]) == dict(width)
    kinds = {r["alias"]: (r["kind_id"], r["kind_name"]) for r in
             spark.read.parquet(os.path.join(odd_dir, "event_kinds.parquet")).collect() if r["alias"] is not None}
    en = collections.Counter(e["params"].get("en") for e in plain_events)
    got = _as_dict(Q.label_event_kinds(spark, odd_dir), ["en"], ["kind_id", "kind_name", "events"])
    assert got == {(k,): (*kinds.get(k, (None, None)), v) for k, v in en.items()}


def test_unique_and_approx_visitors(spark, odd_dir, plain_events):
    uu = {e["params"]["uuid"] for e in plain_events if e["params"].get("uuid") is not None}
    assert {r["uuid"] for r in Q.unique_visitors(spark, odd_dir).collect()} == uu
    per_day = collections.defaultdict(set)
    for e in plain_events:
        if e["params"].get("uuid") is not None:
            per_day[_day(e["ts_ms"])].add(e["params"]["uuid"])
    got = _as_dict(Q.approx_daily_uv(spark, odd_dir), ["day"], ["uv_approx"])
    assert set(got) == {(d,) for d in per_day}
    for (d,), est in got.items():
        exact = len(per_day[d])
        assert abs(est - exact) <= max(0.1 * exact, 2)


def test_approx_content_visitors(spark, odd_dir, plain_events):
    exact = collections.defaultdict(set)
    for e in plain_events:
        if e["params"].get("contId") is not None and e["params"].get("uuid") is not None:
            exact[e["params"]["contId"],].add(e["params"]["uuid"])
    got = _as_dict(Q.approx_content_uv(spark, odd_dir), ["cont_id"], ["uv_approx"])
    assert set(got) == set(exact)
    assert all(abs(n - len(exact[k])) <= max(0.1 * len(exact[k]), 2) for k, n in got.items())


def test_routed_events_lie_in_their_own_folder(spark, odd_dir, plain_events, tmp_path):
    want = collections.Counter((e["file_name"], e["ts_ms"], _day(e["ts_ms"]), e["params"]["en"])
                               for e in plain_events if e["params"].get("en") is not None)
    routed = Q.routed_event_export(spark, odd_dir)
    assert collections.Counter(tuple(r) for r in routed.collect()) == want
    write_routed(routed, str(tmp_path / "routed"))
    # Types are kept as text when the folders are read back.
    stored = spark.read.schema(routed.schema).parquet(str(tmp_path / "routed"))
    assert collections.Counter(tuple(r) for r in stored.select(*routed.columns).collect()) == want


def test_wide_events_hold_each_events_fields(spark, odd_dir, plain_events):
    def fields(e):
        p = e["params"]
        return (_day(e["ts_ms"]).strftime("%Y%m%d"), str(e["ts_ms"]), e["ip"] or "",
                *[p.get(k) or "" for k in ("uuid", "en", "appId", "userId", "clientVersion")])

    # Lines sent again into the same file are one event.
    different = {(e["file_name"], e["ts_ms"], e["ip"], tuple(sorted(e["params"].items(), key=lambda x: x[0])))
                 for e in plain_events}
    want = collections.Counter(fields({"ts_ms": t, "ip": ip, "params": dict(p)}) for _, t, ip, p in different)
    rows = Q.wide_event_export(spark, odd_dir).collect()
    assert len({r["rowKey"] for r in rows}) == len(rows)
    assert collections.Counter((r["rowKey"][:8], r["s_time"], r["ip"], r["uuid"], r["en"], r["app_id"], r["user_id"],
                                r["ver"]) for r in rows) == want


def test_peak_sessions(spark, odd_dir, plain_events):
    spans = {}
    for e in plain_events:
        if e["params"].get("sessionId"):
            a, b = spans.get(e["params"]["sessionId"], (e["ts_ms"], e["ts_ms"]))
            spans[e["params"]["sessionId"]] = min(a, e["ts_ms"]), max(b, e["ts_ms"])
    offset, length = 8 * 3_600_000, 86_400_000
    opened = collections.defaultdict(set)
    for a, b in spans.values():
        for day in range((a + offset) // length, (b + offset) // length + 1):
            opened[day].add(max(a, day * length - offset))
    want = {}
    for day, moments in opened.items():
        levels = {t: sum(a <= t <= b for a, b in spans.values()) for t in moments}
        peak = max(levels.values())
        want[dt.date(1970, 1, 1) + dt.timedelta(day),] = (peak, min(t for t, n in levels.items() if n == peak))
    assert _as_dict(Q.peak_concurrent_sessions(spark, odd_dir), ["day"], ["peak", "peak_ms"]) == want


def test_peak_of_touching_sessions_and_midnight(spark):
    midnight = 1_704_038_400_000  # 2024-01-01 at UTC+8
    spans = [("a", midnight - 10, 20), ("b", midnight + 10, 0), ("c", midnight + 11, 5), ("d", midnight - 10, 0)]
    rows = spark.createDataFrame(spans, "session_id string, start_ms long, length_ms long")
    assert _as_dict(sessions.peak_sessions(rows), ["day"], ["peak", "peak_ms"]) == {
        (dt.date(2023, 12, 31),): (2, midnight - 10), (dt.date(2024, 1, 1),): (2, midnight + 10)}


def test_related_contents(spark, odd_dir, plain_events):
    seen = collections.defaultdict(set)
    for e in plain_events:
        p = e["params"]
        if p.get("sessionId") and p.get("en") in ("e_pv", "live") and p.get("contId") is not None:
            seen[p["sessionId"]].add(p["contId"])
    shared = collections.defaultdict(collections.Counter)
    for contents in seen.values():
        for a in contents:
            shared[a].update(contents - {a})
    want = {(a, b): (i, n) for a, others in shared.items()
            for i, (b, n) in enumerate(sorted(others.items(), key=lambda x: (-x[1], x[0].encode()))[:10], 1)}
    assert _as_dict(Q.related_contents(spark, odd_dir), ["cont_id", "related_id"], ["rank", "sessions"]) == want


def test_source_menu_check(spark, odd_dir, plain_events):
    counts = {"all": [0, 0], "8212": [0, 0]}
    for e in plain_events:
        s, m = e["params"].get("srcContId"), e["params"].get("menuId")
        if s is None or m is None:
            continue
        counts["all"][0 if s == m else 1] += 1
        if m == "8212":
            counts["8212"][0 if s == m else 1] += 1
    assert _as_dict(Q.source_menu_check(spark, odd_dir), ["scope"], ["same", "different"]) == {
        (k,): tuple(v) for k, v in counts.items()}


def test_monthly_users(spark, odd_dir, plain_events):
    want = {(e["file_name"][:6], e["params"]["userId"]) for e in plain_events if e["params"].get("userId")}
    got = {(r["month"], r["user_id"]) for r in Q.monthly_users_load(spark, odd_dir).collect()}
    assert got == want


def test_page_transitions_hot_session_split_over_tasks(spark):
    from clicksift.operators import sessions as S
    # Made-up views: one session far larger than the rest, so the range
    # partitioning splits it over several tasks.
    rows = []
    for i in range(2000):
        rows.append(("hot", 1_700_000_000_000 + i, f"c{i % 7}"))
    for s in range(50):
        for i in range(3):
            rows.append((f"s{s:02d}", 1_700_000_000_000 + i, f"c{(s + i) % 5}"))
    lines = spark.createDataFrame(
        [(f"f{j}", f"1.2.3.4^A{ts / 1000:.3f}^A/b.gif?en=e_pv&sessionId={sid}&contId={c}")
         for j, (sid, ts, c) in enumerate(rows)], "file_name string, line string")
    from clicksift.operators import beacons as B
    got = {(r["from_cont"], r["to_cont"]): r["transitions"] for r in
           S.page_transitions(B.good_events(B.parse_beacons(lines.repartition(6)))).collect()}
    want = collections.Counter()
    by_session = collections.defaultdict(list)
    for sid, ts, c in rows:
        by_session[sid].append((ts, c))
    for views in by_session.values():
        views.sort()
        for a, b in zip(views, views[1:]):
            want[(a[1], b[1])] += 1
    assert got == dict(want)
