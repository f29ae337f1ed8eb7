"""Reports that answer from a store, against plain Python over the same lines."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import math
import os
import re

import numpy as np
import pytest

from clicksift.operators import linking, moderation, visitor_sets
from clicksift.operators import sessions as S
from clicksift.plans import beacon_queries as Q
from clicksift.plans import stored_reports as R
from clicksift.session import shared_dir
from tests import plain_parsing as plain

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def plain_events(spark, odd_dir):
    rows = spark.read.parquet(os.path.join(odd_dir, "beacon_lines.parquet")).collect()
    parsed = [plain.parse_lenient(r["line"]) | {"file_name": r["file_name"]} for r in rows]
    return [e for e in parsed if e["parse_error"] is None]


def _sessions(events):
    found = collections.defaultdict(list)
    for e in events:
        if e["params"].get("sessionId"):
            found[e["params"]["sessionId"]].append(e)
    return found


def _content(e):
    return e["params"].get("contId") if e["params"].get("en") in ("e_pv", "live") else None


def _days(found):
    return [min(found) + i * DAY for i in range((max(found) - min(found)).days + 1)]


def test_region_report_changes(spark, small_dir):
    last = {}
    for r in sorted(R.region_report_changes(spark, small_dir).collect(), key=lambda r: r["arrival_day"]):
        key = (r["country"], r["province"], r["day"])
        assert last.get(key, 0) == r["old_events"] < r["new_events"]
        last[key] = r["new_events"]
    assert last == {tuple(r)[:3]: r["events"] for r in Q.region_daily_report(spark, small_dir).collect()}


def test_rolling_visitors(spark, odd_dir, plain_events):
    seen = collections.defaultdict(set)
    for e in plain_events:
        if e["params"].get("uuid") is not None:
            seen[plain.local_day(e["ts_ms"])].add(e["params"]["uuid"])
    want = {day: tuple(len(set().union(*(seen.get(day - i * DAY, ()) for i in range(n)))) for n in (1, 7, 30))
            for day in _days(seen)}
    assert {r["day"]: tuple(r)[1:] for r in R.rolling_visitors(spark, odd_dir).collect()} == want


def test_visitor_sets_grow_by_batches(spark, tmp_path):
    a, b = dt.date(2024, 1, 1), dt.date(2024, 1, 3)
    # Made-up visits; more visitors than one piece of a bitmap holds.
    batches = [[(a, f"v{i}") for i in range(40_000)], [(b, f"v{i}") for i in range(39_990, 40_010)] + [(a, "late"), (a, "v1")]]
    for number, rows in [*enumerate(batches), (1, batches[1])]:
        visitor_sets.store_visitors(spark.createDataFrame(rows, "day date, uuid string"), str(tmp_path), number)
    got = sorted(map(tuple, visitor_sets.rolling_visitors(spark, str(tmp_path), [1, 3]).collect()))
    assert got == [(a, 40_001, 40_001), (a + DAY, 0, 40_001), (b, 20, 40_011)]


def test_session_length_trend(spark, odd_dir, plain_events):
    by_day = collections.defaultdict(list)
    for events in _sessions(plain_events).values():
        times = [e["ts_ms"] for e in events]
        by_day[plain.local_day(min(times))].append(max(times) - min(times))
    got = {(r["day"], r["span_days"], r["q"]): r for r in R.session_length_trend(spark, odd_dir).collect()}
    count = 0
    for day, span in itertools.product(_days(by_day), (1, 7, 30)):
        lengths = sorted(x for i in range(span) for x in by_day.get(day - i * DAY, ()))
        for q in (0.5, 0.9, 0.99) if lengths else ():
            row, n = got[day, span, q], len(lengths)
            count += 1
            ranks = [i for i, x in enumerate(lengths, 1) if x == row["length_ms"]]
            assert row["sessions"] == n
            assert min(abs(rank - math.ceil(q * n)) for rank in ranks) <= max(1, 0.01 * n)
    assert count == len(got)


def test_quality_model_learns_by_batches(spark, odd_dir):
    lines = [r["line"] for r in spark.read.parquet(os.path.join(odd_dir, "quality_samples.parquet")).collect()]
    samples = collections.defaultdict(list)
    for line in lines:
        try:
            values = [float(x) for x in line.split(";")]
        except ValueError:
            continue
        if len(values) == 12:
            samples[1 + len(line) % 3].append(values)
    got = collections.defaultdict(dict)
    for r in R.quality_regression_update(spark, odd_dir).collect():
        got[r["batch"]][r["term"]] = (r["samples"], r["coefficient"])
    for batch in (1, 2, 3):
        rows = np.array([x for b in range(1, batch + 1) for x in samples[b]])
        x = np.column_stack([np.ones(len(rows)), rows[:, :-1]])
        want = np.linalg.lstsq(x, rows[:, -1], rcond=None)[0]
        terms = [got[batch][t] for t in ("intercept", *[f"f{i}" for i in range(1, 12)])]
        assert {n for n, _ in terms} == {len(rows)}
        assert np.allclose([c for _, c in terms], want, rtol=1e-6, atol=1e-8)


def test_monthly_user_turnover(spark, odd_dir, plain_events):
    users = collections.defaultdict(set)
    for e in plain_events:
        if e["params"].get("userId"):
            users[e["file_name"][:6]].add(e["params"]["userId"])
    want, before, earlier = [], set(), set()
    for month in ("202312", "202401", "202402", "202403"):
        now = users[month]
        want.append((month, len(now), len(now - earlier), len(now & before), len((now & earlier) - before), len(before - now)))
        before, earlier = now, earlier | now
    assert sorted(map(tuple, R.monthly_user_turnover(spark, odd_dir).collect())) == want


def test_frequent_viewing_paths(spark, odd_dir, plain_events):
    found = collections.Counter()
    for events in _sessions(plain_events).values():
        views = sorted({(e["ts_ms"], _content(e)) for e in events if _content(e) is not None})
        paths = {()}
        for _, content in views:
            paths |= {(*path, content) for path in paths if len(path) < 5}
        found.update(path for path in paths if len(path) > 1)
    want = {path + (None,) * (5 - len(path)): n for path, n in found.items() if n >= 5}
    assert {tuple(r)[:5]: r["sessions"] for r in R.frequent_viewing_paths(spark, odd_dir).collect()} == want


def test_content_watch_time(spark, odd_dir, plain_events):
    want = collections.defaultdict(lambda: [0, 0, 0])
    for events in _sessions(plain_events).values():
        times = sorted({e["ts_ms"] for e in events})
        following = dict(zip(times, times[1:]))
        for ms, content in {(e["ts_ms"], _content(e)) for e in events if _content(e) is not None}:
            row = want[content]
            row[0] += 1
            row[1] += ms not in following
            row[2] += following.get(ms, ms) - ms
    assert {r["cont_id"]: list(r)[1:] for r in R.content_watch_time(spark, odd_dir).collect()} == dict(want)


def test_contents_of_large_sessions_meet_once(spark, odd_dir, monkeypatch):
    want = sorted(map(tuple, Q.related_contents(spark, odd_dir).collect()))
    monkeypatch.setattr(S, "BLOCK_CONTENTS", 2)
    assert sorted(map(tuple, Q.related_contents(spark, odd_dir).collect())) == want


@pytest.mark.parametrize("limit", [1_000_000, 400])
def test_feed_ledger(spark, odd_dir, limit):
    files = collections.defaultdict(lambda: [0, 0])
    for r in spark.read.parquet(os.path.join(odd_dir, "beacon_lines.parquet")).collect():
        file = files[r["file_name"].split("_c")[1].removesuffix(".log"), r["file_name"]]
        file[0] += 1
        file[1] += plain.parse_lenient(r["line"])["parse_error"] is None
    want, position = set(), collections.Counter()
    for (collector, name), (lines, events) in sorted(files.items()):
        start = position[collector]
        position[collector] += lines
        if name[:8] >= "20240201":
            want.add((collector, name, start, start + lines, events))
    assert set(map(tuple, R.feed_ledger(spark, odd_dir, limit).collect())) == want


def _groups(links, nodes):
    """Smallest reachable node of each node, by repeated relabelling."""
    found, changed = {n: n for n in nodes}, True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def _expected_groups(events):
    nodes, links = set(), set()
    for params in events:
        used = [f"{kind}:{params[key]}" for kind, key in (("device", "uuid"), ("account", "userId")) if params.get(key)]
        nodes.update(used)
        links.update([tuple(used)] if len(used) == 2 else [])
    groups = _groups(links, nodes)
    sizes = collections.Counter((group, node.split(":", 1)[0]) for node, group in groups.items())
    return {(*node.split(":", 1), group, sizes[group, "device"], sizes[group, "account"])
            for node, group in groups.items()}


def test_linked_visitors(spark, odd_dir, plain_events):
    got = list(map(tuple, R.linked_visitors(spark, odd_dir).collect()))
    assert len(got) == len(set(got)) and set(got) == _expected_groups([e["params"] for e in plain_events])


def test_long_chains_and_busy_accounts_are_one_group(spark):
    # Made-up ids: a chain of 40 devices, an account on 300 devices, and odd ones.
    rows = [{"uuid": f"d{i + k:03}", "userId": f"a{i:03}"} for i in range(40) for k in (0, 1)]
    rows += [{"uuid": f"many{i}", "userId": "busy"} for i in range(300)] + [{"uuid": "x:y", "userId": ""}] * 2
    rows += [{"uuid": "same", "userId": None}, {"userId": "same"}, {"uuid": "", "userId": None}, {}]
    events = spark.createDataFrame([(r,) for r in rows], "params map<string,string>")
    got = list(map(tuple, linking.linked_identities(events).collect()))
    assert len(got) == len(set(got)) and set(got) == _expected_groups(rows)
    assert linking.linked_identities(events.where("false")).count() == 0


def test_components_leave_one_table_behind(spark):
    folder = shared_dir(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    found = linking.connected_components(spark.range(50).selectExpr("id AS a", "id + 1 AS b"), "a", "b")
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(51)}
    assert len(set(os.listdir(folder)) - before) == 1


def test_auditor_totals_reconcile(spark, odd_dir, tmp_path):
    newest = {}
    for r in spark.read.parquet(os.path.join(odd_dir, "auditor_cells.parquet")).collect():
        key = re.fullmatch(r"(.+)_(\d{8})_review", r["row_key"] or "", re.S)
        if key and (r["family"], r["qualifier"]) == ("info", "person_bc_amt"):
            newest[key.groups()] = max(newest.get(key.groups(), (-1, "")), (r["version"], r["value"] or ""))
    stored = {}
    for (auditor, day), (_, value) in newest.items():
        number = re.fullmatch(r"[+-]?\d+(\.\d+)?", value.strip())
        stored[dt.datetime.strptime(day, "%Y%m%d").date(), auditor] = int(float(number[0])) if number else None
    counted = {(r["day"], r["auditor"]): r["items"] for r in Q.auditor_daily_report(spark, odd_dir).collect()}
    want = set()
    for key in stored.keys() | counted.keys():
        a, b = stored.get(key), counted.get(key)
        status = ("missing" if key not in stored else "unreadable" if a is None else "uncounted" if b is None
                  else "equal" if a == b else "different")
        want.add((*key, a, b, status))
    got = R.auditor_totals_reconcile(spark, odd_dir, str(tmp_path / "repairs"))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
    repairs = spark.read.parquet(str(tmp_path / "repairs"))
    assert {tuple(r) for r in repairs.collect()} == {r for r in want if r[4] != "equal"}


def test_reconciled_totals_of_odd_keys(spark):
    # Made-up cells: names with "_", days that do not exist, values that are cut off or no numbers.
    cells = [("a_b_20240101_review", "12.9", 2), ("a_b_20240101_review", "5", 1), ("x_20240230_review", "1", 1),
             ("_20240101_review", "1", 1), ("c_20240101_review", " -3.5 ", 1), ("d_20240101_review", "1.", 1),
             ("e_20240101_review", None, 1), ("f_20240101_review", "7", 1)]
    day = dt.date(2024, 1, 1)
    counts = spark.createDataFrame([(day, "a_b", 12), (day, "f", 8), (day, "", 1), (day, "e", 2)],
                                   "day date, auditor string, items long")
    found = moderation.reconcile_totals(counts, spark.createDataFrame(
        [(key, "info", "person_bc_amt", value, version) for key, value, version in cells],
        "row_key string, family string, qualifier string, value string, version long"))
    assert {tuple(r)[1:] for r in found.collect()} == {
        ("a_b", 12, 12, "equal"), ("c", -3, None, "uncounted"), ("d", None, None, "unreadable"),
        ("e", None, 2, "unreadable"), ("f", 7, 8, "different"), ("", None, 1, "missing")}
