"""The Spark beacon parsers against the plain Python rules, on real and
made-up lines."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from clicksift.operators import beacons as B
from tests import plain_parsing as plain

# Lines made up for the test: one per parser edge case.
EDGE_LINES = [
    "",
    "   ",
    "1.2.3.4^A1700000000.5",
    "1.2.3.4^A1700000000.5^A/b.gif?a=1^Aextra",
    "1.2.3.4^A1700000000.5^A/b.gif?a=1^A",
    "1.2.3.4^A1700000000.123^A/b.gif",
    "1.2.3.4^A1700000000.123^A/b.gif?a=1?b=2",
    "1.2.3.4^Aabc^A/b.gif?a=1",
    "1.2.3.4^A^A/b.gif?a=1",
    "1.2.3.4^A1.7e9^A/b.gif?a=1",
    " ^A1700000000^A/b.gif?a=1",
    "1.2.3.4^A1700000000.9999^A/b.gif?a=1&a=2&b=x=y&=z&junk&c=&d=null&e=50%&f=%zz&g=b+c&h=%E6%B5%B7",
    "1.2.3.4^A1700000000^A/b.gif?UUID=A&uuid=b&ip=9.9.9.9&x=%41%",
    "1.2.3.4^A1700000000^A/b.gif?k=a b 海&&k2=%FF",
    "1.2.3.4^A1700000000^A/b.gif?",
    "1.2.3.4^A1700000000^A/b.gif?v=+&w=%20&n=null",
]


def _rows(spark, lines, parser):
    df = spark.createDataFrame([(f"f{i}", line) for i, line in enumerate(lines)], "file_name string, line string")
    return {r["file_name"]: r for r in parser(df).collect()}


def _check(spark, lines, parser, plain_parser):
    got = _rows(spark, lines, parser)
    for i, line in enumerate(lines):
        want = plain_parser(line)
        row = got[f"f{i}"]
        assert row["parse_error"] == want["parse_error"], line
        assert row["ip"] == want["ip"], line
        assert row["ts_ms"] == want["ts_ms"], line
        assert row["path"] == want["path"], line
        assert (dict(row["params"]) if row["params"] is not None else None) == want["params"], line
        if row["ts_ms"] is not None:
            assert int(row["ts"].timestamp() * 1000) == row["ts_ms"]


def test_lenient_edge_cases(spark):
    _check(spark, EDGE_LINES, B.parse_beacons, plain.parse_lenient)


def test_strict_edge_cases(spark):
    _check(spark, EDGE_LINES, B.parse_beacons_strict, plain.parse_strict)


def test_last_repeat_wins_and_null_literal(spark):
    row = list(_rows(spark, ["1.2.3.4^A1^A/b.gif?a=1&a=2&b=null"], B.parse_beacons).values())[0]
    assert row["params"] == {"a": "2", "b": None}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_parsers_match_plain_rules_on_tables(spark, data_root, folder):
    lines = [r["line"] for r in spark.read.parquet(os.path.join(data_root, folder, "beacon_lines.parquet"))
             .select("line").collect()]
    _check(spark, lines, B.parse_beacons, plain.parse_lenient)
    _check(spark, lines, B.parse_beacons_strict, plain.parse_strict)


def test_reject_reasons(spark, odd_dir):
    lines = spark.read.parquet(os.path.join(odd_dir, "beacon_lines.parquet"))
    got = {r["reason"]: r["count"] for r in B.reject_reason_counts(lines).collect()}
    want = {"format": 0, "time": 0, "no_equals": 0, "empty_key": 0}
    for (line,) in lines.select("line").collect():
        p = plain.parse_lenient(line)
        if p["parse_error"]:
            want[p["parse_error"]] += 1
        if p["parse_error"] == "format":
            continue
        request = line.split(plain.SEP)[2]
        if "?" not in request:
            continue
        for piece in request.split("?", 1)[1].split("&"):
            if "=" not in piece:
                want["no_equals"] += 1
            elif piece.split("=", 1)[0] == "":
                want["empty_key"] += 1
    assert got == {k: v for k, v in want.items() if v > 0}


def test_line_field_profile(spark, odd_dir):
    lines = spark.read.parquet(os.path.join(odd_dir, "beacon_lines.parquet"))
    got = {r["fields"]: r["lines"] for r in B.line_field_profile(lines).collect()}
    want: dict[int, int] = {}
    for (line,) in lines.select("line").collect():
        n = plain.field_count(line)
        want[n] = want.get(n, 0) + 1
    assert got == want


def test_expand_url_params_nested_wins(spark):
    # Made-up event whose url carries its own query string.
    lines = ["1.2.3.4^A1700000000^A/b.gif?id=outer&url=http%3A%2F%2Fx%2Fp%3Fid%3D7%26from%3Dhome%26ch%3Dnull"]
    df = spark.createDataFrame([("f", lines[0])], "file_name string, line string")
    row = B.expand_url_params(B.parse_beacons(df)).collect()[0]
    assert row["params"]["id"] == "7"
    assert row["params"]["from"] == "home"
    assert row["params"]["ch"] is None
    assert "url" in row["params"]


def test_no_double_parse_in_plan(spark, small_dir):
    df = B.good_events(B.parse_beacons(spark.read.parquet(os.path.join(small_dir, "beacon_lines.parquet"))))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.filter(B.has_param("en")).explain(mode="formatted")
    plan = buf.getvalue()
    # The parameter scan appears in one operator only: filters stay above it.
    blocks = [block for block in plan.split("\n\n") if "regexp_extract_all(" in block]
    assert len(blocks) == 1


def test_selected_keys_equal_full_map(spark, odd_dir):
    lines = spark.read.parquet(os.path.join(odd_dir, "beacon_lines.parquet"))
    keys = ["en", "uuid", "sessionId", "contId", "clientIp", "UUID", "url", "absent"]
    full = {(r["file_name"], r["line"]): r for r in B.parse_beacons(lines, keep_line=True).collect()}
    for r in B.parse_beacons(lines, keep_line=True, keys=keys).collect():
        f = full[(r["file_name"], r["line"])]
        assert r["parse_error"] == f["parse_error"]
        want = None if f["params"] is None else {k: v for k, v in f["params"].items() if k in keys}
        assert (None if r["params"] is None else dict(r["params"])) == want
