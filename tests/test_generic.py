"""Generic operators: laws from small made-up inputs, sampling properties,
positions and regression."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicksift.operators import regression as REG
from clicksift.operators import relational as R
from clicksift.operators import sampling as SM
from clicksift.plans import side_queries as SQ


def test_double_filter_expand_law(spark):
    df = spark.createDataFrame([(i, i) for i in range(1, 10)], "p_partkey long, p_size int")
    doubled = df.select("p_partkey", (F.col("p_size") * 2).alias("x")).filter("x > 10")
    assert sorted(r["x"] for r in doubled.collect()) == [12, 14, 16, 18]
    assert R.expand_up_to(doubled, "x", 20).count() == 24


def test_subtract_keeps_duplicates_and_matches_null(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (2,), (None,)], "v int")
    b = spark.createDataFrame([(1,), (None,)], "v int")
    assert sorted(r["v"] for r in R.subtract_keep_duplicates(a, b, ["v"]).collect()) == [2, 2]


def test_keyed_aggregates_law(spark):
    df = spark.createDataFrame([(1, v) for v in (1, 2, 3)] + [(2, v) for v in (4, 5, 6)], "k int, v int")
    sums = {r["k"]: (r["s"], r["c"]) for r in df.groupBy("k").agg(F.sum("v").alias("s"), F.count("v").alias("c")).collect()}
    assert sums == {1: (6, 3), 2: (15, 3)}
    buckets = spark.createDataFrame([(1, b, float(v)) for b, v in [(0, 1), (0, 2), (0, 3), (1, 4), (1, 5), (1, 6)]],
                                    "k int, b int, v double")
    assert R.sum_of_bucket_maxima(buckets, ["k"], [F.col("b")], "v").first()["total"] == 9.0


def test_cogroup_empty_sides(spark):
    a = spark.createDataFrame([(1, "x"), (1, None), (2, "y"), (None, "z")], "k long, name string")
    b = spark.createDataFrame([(1, 10), (3, 30), (3, 31)], "k long, o long")
    got = {r["key"]: (r["names"], r["orders"]) for r in
           R.cogroup(a, b, "k", "k", "name", "o", "key", "names", "orders").collect()}
    assert got == {1: (["x"], [10]), 2: (["y"], []), 3: ([], [30, 31])}


def test_global_position_independent_of_partitioning(spark, small_dir):
    orders = spark.read.parquet(os.path.join(small_dir, "orders.parquet")).select("o_orderkey", "o_orderdate")
    order = [F.asc_nulls_last("o_orderdate"), F.asc("o_orderkey")]
    a = {r["o_orderkey"]: r["pos"] for r in R.global_position(orders.repartition(7), order).collect()}
    b = {r["o_orderkey"]: r["pos"] for r in R.global_position(orders.coalesce(1), order).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, len(a) + 1))
    rows = sorted(orders.collect(), key=lambda r: (r["o_orderdate"] is None, r["o_orderdate"], r["o_orderkey"]))
    assert [a[r["o_orderkey"]] for r in rows] == list(range(1, len(rows) + 1))


def test_sampling_properties(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    orders = spark.read.parquet(os.path.join(d, "orders.parquet"))
    n = orders.count()
    s1 = {r["o_orderkey"] for r in SQ.sample_fraction(spark, d).collect()}
    s2 = {r["o_orderkey"] for r in SM.sample_fraction(orders.repartition(5), 0.1, 7).collect()}
    assert s1 == s2
    assert abs(len(s1) - 0.1 * n) <= 5 * math.sqrt(0.09 * n) + 10
    split = SQ.random_split(spark, d).collect()
    assert len(split) == n and {r["split"] for r in split} <= {0, 1}
    zero = sum(1 for r in split if r["split"] == 0)
    assert abs(zero - 0.3 * n) <= 5 * math.sqrt(0.21 * n) + 10
    drawn = SQ.sample_exact(spark, d).collect()
    assert len(drawn) == 100
    keys = {r["c_custkey"]: r["c_name"] for r in spark.read.parquet(os.path.join(d, "customer.parquet")).collect()}
    assert all(keys[r["c_custkey"]] == r["c_name"] for r in drawn)


def test_regression_matches_least_squares(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.01")
    lines = spark.read.parquet(os.path.join(d, "quality_samples.parquet"))
    samples = REG.parse_samples(lines)
    rows = samples.select(*REG.FEATURES, "label").collect()
    x = np.array([[r[f] for f in REG.FEATURES] for r in rows])
    y = np.array([r["label"] for r in rows])
    design = np.hstack([np.ones((len(x), 1)), x])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    model = REG.fit(samples)
    path = str(tmp_path / "model")
    REG.save(model, path)
    loaded = REG.load(path)
    got = {r["term"]: r["coefficient"] for r in REG.coefficients(spark, loaded).collect()}
    want = dict(zip(["intercept"] + REG.FEATURES, beta))
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-6, abs=1e-6), k
    scored = REG.predict(loaded, REG.parse_samples(lines, labelled_only=False)).collect()
    for r in scored[:50]:
        feats = [float(v) for v in r["line"].split(";")[:11]]
        assert r["prediction"] == pytest.approx(beta[0] + float(np.dot(beta[1:], feats)), rel=1e-6)


def test_scan_position_is_a_permutation(spark, small_dir):
    orders = spark.read.parquet(os.path.join(small_dir, "orders.parquet")).select("o_orderkey").repartition(5)
    pos = [r["pos"] for r in R.scan_position(orders).collect()]
    assert sorted(pos) == list(range(1, len(pos) + 1))
