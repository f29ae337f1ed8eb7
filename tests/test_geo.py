"""Range joins against a plain bisect lookup."""

from __future__ import annotations

import bisect
import os

from pyspark.sql import functions as F

from clicksift.operators import geo as G
from tests import plain_parsing as plain


def test_range_starts_are_previous_end_plus_one(spark, small_dir):
    ranges = spark.read.parquet(os.path.join(small_dir, "ip_city_ranges.parquet"))
    got = sorted((r["ip_end"], r["ip_start"]) for r in G.contiguous_range_starts(ranges).collect())
    ends = [e for e, _ in got]
    assert got[0][1] == 0
    for i in range(1, len(got)):
        assert got[i][1] == ends[i - 1] + 1


def test_geo_enrich_matches_bisect(spark, odd_dir):
    ranges = spark.read.parquet(os.path.join(odd_dir, "ip_city_ranges.parquet"))
    table = sorted((r["ip_end"], r["country"], r["province"], r["city"]) for r in ranges.collect())
    ends = [t[0] for t in table]
    # Made-up addresses at range edges plus invalid ones.
    probes = ["0.0.0.1", "1.0.0.0", "255.255.255.255", "256.1.1.1", "01.2.3.4", "0.1.2.3", "::1", None, ""]
    for e in ends[:50]:
        for v in (e - 1, e, e + 1):
            if 0 < v < 2**32 and (v >> 24) > 0:
                probes.append(f"{v >> 24}.{(v >> 16) & 255}.{(v >> 8) & 255}.{v & 255}")
    events = spark.createDataFrame([(i, p) for i, p in enumerate(probes)], "id int, ip string")
    got = {r["id"]: (r["country"], r["province"], r["city"]) for r in G.geo_enrich(events, ranges).collect()}
    for i, ip in enumerate(probes):
        n = plain.ip_number(ip)
        if n is None:
            want = ("unknown",) * 3
        else:
            row = table[bisect.bisect_left(ends, n)]
            want = tuple(x if x != "" else "unknown" for x in row[1:])
        assert got[i] == want, ip


def test_range_lookup_with_gaps(spark):
    # Made-up district ranges with a gap between them and a NULL location.
    ranges = spark.createDataFrame(
        [(10, 20, ["a"]), (30, 70000, None), (70001, 70001, ["b"])],
        "ip_start long, ip_end long, location array<string>")
    ips = spark.createDataFrame([(n,) for n in [9, 10, 20, 21, 29, 30, 65536, 70000, 70001, 70002]], "ip_num long")
    got = {r["ip_num"]: (r["location"], r["_hit"]) for r in G.range_lookup(
        ips, ranges.withColumn("_hit", F.lit(True)), "ip_num", ["location", "_hit"]).collect()}
    assert got[10] == (["a"], True) and got[20] == (["a"], True)
    assert got[9] == (None, None) and got[21] == (None, None) and got[29] == (None, None)
    assert got[30] == (None, True) and got[65536] == (None, True) and got[70000] == (None, True)
    assert got[70001] == (["b"], True) and got[70002] == (None, None)


def test_dense_prefix_uses_fine_keys(spark):
    # Made-up district ranges: 200 small ranges with gaps inside one /16,
    # one range crossing into the next /16, and a sparse range elsewhere.
    base = (100 << 24) | (64 << 16)
    rows = [(base + 300 * i, base + 300 * i + 199, [f"d{i}"]) for i in range(200)]
    rows.append((base + 65500, base + 65536 + 10, ["cross"]))
    rows.append((5 << 24, (5 << 24) + 1000, ["sparse"]))
    ranges = spark.createDataFrame(rows, "ip_start long, ip_end long, location array<string>")
    listed, marks = G.list_by_key(ranges)
    assert [r["_dense_prefix"] for r in marks.collect()] == [base >> 16]
    probes = sorted({v for s, e, _ in rows for v in (s - 1, s, e, e + 1)})
    ips = spark.createDataFrame([(n,) for n in probes], "ip_num long")
    got = {r["ip_num"]: r["location"] for r in G.range_lookup(ips, ranges, "ip_num", ["location"]).collect()}
    for n in probes:
        want = next((loc for s, e, loc in rows if s <= n <= e), None)
        assert got[n] == want, n
