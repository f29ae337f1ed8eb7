"""Positions, steps between contents, visitor reports and odd input, each
compared with a plain recomputation.  All rows are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clicksift.operators import beacons, cells, periods, relational, sessions, tags, traffic
from clicksift.plans import beacon_queries, side_queries
from clicksift.sinks import text


def _events(spark, rows):
    """Parsed events from (ts_ms, parameters) pairs."""
    return spark.createDataFrame([(t, "1.2.3.4", p) for t, p in rows],
                                 "ts_ms long, ip string, params map<string,string>").withColumn(
        "ts", F.timestamp_millis("ts_ms"))


@pytest.mark.parametrize("how", ["collected", "cached", "written", "wider"])
def test_positions_survive_any_reading(spark, data_root, tmp_path, how):
    d = os.path.join(data_root, "sf0.01")
    orders = spark.read.parquet(os.path.join(d, "orders.parquet"))
    columns = orders.columns if how == "wider" else ["o_orderkey", "o_orderdate"]
    got = relational.global_position(orders.select(columns), [F.asc_nulls_last("o_orderdate"), F.asc("o_orderkey")])
    if how == "cached":
        got = got.cache()
        assert got.count() == orders.count()
    if how == "written":
        got.write.parquet(str(tmp_path / "out"))
        got = spark.read.parquet(str(tmp_path / "out"))
    rows = sorted(got.collect(), key=lambda r: r["pos"])
    assert [r["pos"] for r in rows] == list(range(1, orders.count() + 1))
    keys = [(r["o_orderdate"] is None, r["o_orderdate"], r["o_orderkey"]) for r in rows]
    assert keys == sorted(keys)


def test_steps_of_long_and_short_sessions(spark):
    random.seed(3)
    rows = []
    for session, n in (("hot", 400), ("one", 1), ("pair", 2), ("gap", 5)):
        for _ in range(n):
            t = random.randrange(0, 40) * (3_600_000 if session == "gap" else 400_000)
            rows.append((t, {"sessionId": session, "en": "e_pv", "contId": random.choice("abc")}))
    views = defaultdict(list)
    for t, p in rows:
        views[p["sessionId"]].append((t, p["contId"]))
    want = []
    for session, seen in views.items():
        seen.sort()
        want += [(session, i, a[1], a[0], b[1], b[0]) for i, (a, b) in enumerate(zip(seen, seen[1:]), 1)]
    got = [tuple(r) for r in sessions.content_steps(_events(spark, rows)).collect()]
    assert sorted(got) == sorted(want)
    counts = {(r[0], r[1]): r[2] for r in sessions.page_transitions(_events(spark, rows)).collect()}
    assert counts == Counter((w[2], w[4]) for w in want)


def test_paths_meet_only_their_own_sessions(spark, monkeypatch):
    stored = []

    class Table(sessions.ScratchTable):
        def __init__(self, rows, name):
            super().__init__(rows, name)
            stored.append(self.table.count())

    monkeypatch.setattr(sessions, "ScratchTable", Table, raising=False)
    # 200 groups of five sessions; each group views three contents of its own, the first one twice.
    rows = [(t, {"sessionId": f"{group}-{n}", "en": "e_pv", "contId": f"{group}{content}"})
            for group in range(200) for n in range(5) for t, content in enumerate("abca")]
    got = {tuple(r) for r in sessions.frequent_paths(_events(spark, rows), 5).collect()}
    paths = ["ab", "ac", "aa", "bc", "ba", "ca", "abc", "aba", "aca", "bca", "abca"]
    assert got == {(*[f"{g}{c}" for c in path], *[None] * (5 - len(path)), 5) for g in range(200) for path in paths}
    assert stored and sum(stored) < 5 * len(rows)


def test_gap_sessions(spark):
    gap = 1_800_000
    rows = [(t, {"uuid": u}) for u, times in
            {"a": [0, gap, 2 * gap + 1, 2 * gap + 1], "b": [5], "": [7]}.items() for t in times]
    got = {tuple(r) for r in sessions.split_by_gap(_events(spark, rows)).collect()}
    assert got == {("a", 0, gap, gap, 2), ("a", 2 * gap + 1, 2 * gap + 1, 0, 2), ("b", 5, 5, 0, 1)}


def test_first_event_takes_one_events_values(spark):
    rows = [(5, {"uuid": "a", "en": "x", "clientChannel": "c"}), (5, {"uuid": "a", "en": "b", "clientChannel": "z"}),
            (5, {"uuid": "a", "en": "b", "appId": "1"}), (9, {"uuid": "a", "en": "a"}), (3, {"uuid": "b"})]
    got = {tuple(r) for r in traffic.first_events(_events(spark, rows)).collect()}
    assert got == {("a", 5, "b", "1", None), ("b", 3, None, None, None)}


def test_retention_and_funnel(spark):
    day = 86_400_000
    rows = [(0, {"uuid": "a"}), (2 * day, {"uuid": "a"}), (2 * day + 5, {"uuid": "a"}), (1, {"uuid": "b"})]
    got = {tuple(r)[1:] for r in traffic.visitor_retention(_events(spark, rows)).collect()}
    assert got == {(0, 2, 1.0), (2, 1, 0.5)}
    e = lambda u, t, en, ch=None: (t, {"uuid": u, "en": en} | ({"clientChannel": ch} if ch else {}))
    rows = [e("a", 5, "e_la", "x"), e("a", 4, "e_pv"), e("a", 6, "e_pv"), e("a", 6, "e_re"),
            e("b", 5, "e_st", "y"), e("b", 5, "e_la", "x"), e("b", 4, "e_pv"), e("b", 9, "e_re"),
            e("c", 1, "e_la"), e("c", 2, "e_pvi"), e("c", 1, "e_re"), e("d", 1, "e_pv")]
    got = {tuple(r) for r in traffic.registration_funnel(_events(spark, rows)).collect()}
    assert got == {("x", 2, 1, 1), (None, 1, 1, 0)}


def test_views_per_url_add_up(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    views = beacon_queries.content_url_views(spark, d).groupBy(*traffic.CONTENT_KEY).agg(F.sum("views").alias("pv"))
    want = beacon_queries.content_traffic_report(spark, d).select(*traffic.CONTENT_KEY, "pv")
    assert sorted(map(str, views.collect())) == sorted(map(str, want.collect()))


def test_report_lines_read_back(spark, tmp_path):
    values = ["a\tb", "back\\slash", "line\nbreak\r", "\\t", ""]
    text.write_tab_text(spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v string, i int"),
                        str(tmp_path / "out"))
    names = {"\\\\": "\\", "\\t": "\t", "\\n": "\n", "\\r": "\r"}
    got = {}
    for row in spark.read.text(str(tmp_path / "out")).collect():
        value, i = row["value"].split("\t")
        read, at = "", 0
        while at < len(value):
            size = 2 if value[at] == "\\" else 1
            read += names.get(value[at:at + size], value[at:at + size])
            at += size
        got[int(i)] = read
    assert [got[i] for i in range(len(values))] == values


def test_times_beyond_the_calendar_are_errors(spark):
    lines = spark.createDataFrame([("f", f"1.2.3.4^A{t}^A/b.gif?en=e_pv") for t in
                                   ("999999999999999", "253402214399.999", "253402214400", "1700000000.5\n")],
                                  "file_name string, line string")
    for parse in (beacons.parse_beacons, beacons.parse_beacons_strict):
        got = beacons.with_local_day(parse(lines)).collect()
        assert [r["parse_error"] for r in got] == ["time", None, "time", None]


def test_malformed_reviews_have_no_tags(spark):
    good = '{"extInfoList":[{"title":"contentTags","values":["x"]}]}'
    lines = spark.createDataFrame([(f"{i}\t{t}",) for i, t in enumerate(
        [good, good.replace('"', "'"), good + " more", good + good, good[:-1], "", "null"])],
        "line string")
    assert [tuple(r) for r in tags.extract_review_tags(lines).collect()] == [("0", "x")]


def test_dates_take_the_whole_text(spark):
    rows = spark.createDataFrame([("2024-01-01",), ("2024-01-01\n",)], "d string")
    assert [r["shape_ok"] for r in periods.parse_dates(rows, "d").collect()] == [True, False]


def test_leaderboard_truncates(spark):
    values = {"a": "12.99999999999", "b": "99999999999999999999", "c": " -3.7 ", "d": ".5", "e": "n/a", "f": "7"}
    rows = spark.createDataFrame([(f"{k}_20240229_review", "info", "person_bc_amt", v, 1) for k, v in values.items()],
                                 "row_key string, family string, qualifier string, value string, version long")
    got = {r["auditor"]: r["amount"] for r in cells.auditor_leaderboard(rows, "20240229").collect()}
    assert got == {"a": 12, "c": -3, "d": 0, "f": 7, "all": 16}


def test_prediction_uses_the_saved_model(spark, data_root, monkeypatch):
    d = os.path.join(data_root, "sf0.001")
    terms = {r["term"]: r["coefficient"] for r in side_queries.quality_regression_train(spark, d).collect()}
    monkeypatch.setattr(side_queries.REG, "fit", None)  # a second training would fail
    row = side_queries.quality_regression_predict(spark, d).first()
    features = [float(x) for x in row["line"].split(";")[:11]]
    want = terms["intercept"] + sum(terms[f"f{i}"] * x for i, x in enumerate(features, 1))
    assert row["prediction"] == pytest.approx(want)
