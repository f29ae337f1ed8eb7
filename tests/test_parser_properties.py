"""Property test: generated query strings parse the same in Spark and in
the plain Python rules (lenient and strict)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clicksift.operators import beacons as B
from tests import plain_parsing as plain

# Made-up text pieces that exercise the decoder: escapes, stray '%',
# '+', '=', multi-byte characters and words that collide as keys.
_ATOMS = ["a", "b", "k", "uuid", "UUID", "null", "%41", "%E6%B5%B7", "%zz", "%", "%4", "+", "=",
          " ", "海", "é", "%FF", "%20", "x=y", ""]
_piece = st.lists(st.sampled_from(_ATOMS), min_size=0, max_size=4).map("".join)
_query = st.lists(_piece, min_size=0, max_size=6).map("&".join)
_line = st.tuples(
    st.sampled_from(["1.2.3.4", " 10.0.0.1 ", "", "256.1.1.1"]),
    st.sampled_from(["1700000000.123", " 1700000000 ", "abc", "1.5e9", "1700000000.99999"]),
    st.sampled_from(["/b.gif?", "/b.gif", "/x?"]),
    _query,
).map(lambda t: f"{t[0]}^A{t[1]}^A{t[2]}{t[3]}")


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(_line, min_size=40, max_size=40))
def test_generated_lines_match_plain_rules(spark, lines):
    df = spark.createDataFrame([(f"f{i}", x) for i, x in enumerate(lines)], "file_name string, line string")
    for parser, rules in [(B.parse_beacons, plain.parse_lenient), (B.parse_beacons_strict, plain.parse_strict)]:
        got = {r["file_name"]: r for r in parser(df).collect()}
        for i, line in enumerate(lines):
            row, want = got[f"f{i}"], rules(line)
            params = None if row["params"] is None else dict(row["params"])
            assert (row["parse_error"], row["ip"], row["ts_ms"], row["path"], params) == (
                want["parse_error"], want["ip"], want["ts_ms"], want["path"], want["params"]), line
