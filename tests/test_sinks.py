"""Text sinks and keyed versions on small made-up rows."""

from __future__ import annotations

import os

from clicksift.sinks import keyed, text


def test_tab_and_tuple_text(spark, tmp_path):
    df = spark.createDataFrame([("s1", "a:2,b:1"), ("s2", None)], "shop_id string, tags string")
    tab = str(tmp_path / "tab")
    text.write_tab_text(df, tab)
    assert sorted(r["value"] for r in spark.read.text(tab).collect()) == ["s1\ta:2,b:1", "s2\t"]
    counts = spark.createDataFrame([("20240101", "m1", 3)], "day string, auditor string, items long")
    tup = str(tmp_path / "tuple")
    text.write_tuple_text(counts, tup, ["day", "auditor"], "items")
    assert [r["value"] for r in spark.read.text(tup).collect()] == ["(20240101_m1,3)"]


def test_partitioned_rerun_replaces_only_its_partitions(spark, tmp_path):
    path = str(tmp_path / "by_month")
    first = spark.createDataFrame([("202401", "u1"), ("202402", "u2")], "month string, user_id string")
    text.write_partitioned_table(first, path, ["month"], spread_cols=["user_id"])
    rerun = spark.createDataFrame([("202402", "u3")], "month string, user_id string")
    text.write_partitioned_table(rerun, path, ["month"], spread_cols=["user_id"])
    got = sorted((str(r["month"]), r["user_id"]) for r in spark.read.parquet(path).collect())
    assert got == [("202401", "u1"), ("202402", "u3")]
    assert sorted(d for d in os.listdir(path) if d.startswith("month=")) == ["month=202401", "month=202402"]


def test_version_reads_skip_unfinished_versions(spark, tmp_path):
    root = str(tmp_path / "store")
    rows = spark.createDataFrame([("k", 1)], "key string, n long")
    keyed.write_version(rows, root, 0)
    os.makedirs(os.path.join(root, "version=1"))
    assert keyed.committed_versions(spark, root) == [0]
    assert keyed.read_version(spark, root).collect()[0]["n"] == 1
