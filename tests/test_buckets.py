"""Bucketed keyed stores: what an update touches, replays and half-written versions.  All rows are made up."""

from __future__ import annotations

import os

import pytest

from clicksift.sinks import buckets


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _folders(root):
    return {os.path.join(d, f) for d, _, files in os.walk(root) for f in files if f.endswith(".parquet")}


def test_totals_touch_only_their_buckets(spark, tmp_path):
    root, schema = str(tmp_path / "totals"), "k string, n long, amount long"
    add = lambda rows, version: buckets.add(spark, root, spark.createDataFrame(rows, schema), ["k"], ["n", "amount"],
                                            version, buckets=8)
    assert buckets.read_store(spark, root) is None and buckets.read_changes(spark, root) is None
    first = [(f"k{i}", i, 1) for i in range(40)] + [(None, 1, 1), (None, 2, 2)]
    add(first, 0)
    before = _folders(root)
    add([("k3", 10, 0), ("new", 5, 5)], 1)
    written = _folders(root) - before
    assert 1 <= len(written) <= 2 and before <= _folders(root)
    want = {r[0]: r for r in first[:40]} | {None: (None, 3, 3), "k3": ("k3", 13, 1), "new": ("new", 5, 5)}
    assert _rows(buckets.read_store(spark, root)) == sorted(want.values(), key=str)
    assert len(_rows(buckets.read_store(spark, root, 0))) == 41
    changes = buckets.read_changes(spark, root, after=0).select("k", "old_n", "n", "changed_in")
    assert _rows(changes) == [("k3", 3, 13, 1), ("new", 0, 5, 1)]
    assert buckets.read_changes(spark, root).count() == 43
    add([("k3", 10, 0), ("new", 5, 5)], 1)  # replayed
    add([], 2)
    assert _rows(buckets.read_store(spark, root)) == sorted(want.values(), key=str)


def test_newest_values_win(spark, tmp_path):
    root, schema = str(tmp_path / "cells"), "a string, b int, v string"
    put = lambda rows, version: buckets.upsert(spark, root, spark.createDataFrame(rows, schema), ["a", "b"], version)
    put([("x", 1, "old"), ("x", None, "kept"), ("y", 1, "z"), ("y", 1, "a")], 3)
    put([("x", 1, "a"), ("z", 1, None)], 7)
    want = [("x", 1, "a"), ("x", None, "kept"), ("y", 1, "z"), ("z", 1, None)]
    assert _rows(buckets.read_store(spark, root)) == sorted(want, key=str)
    buckets.publish(spark, root, "cells_view")
    assert _rows(spark.table("cells_view")) == sorted(want, key=str)


def test_a_version_without_its_file_is_not_seen(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "store")
    rows = spark.createDataFrame([("k", 1)], "k string, n long")
    buckets.add(spark, root, rows, ["k"], ["n"], 0)

    def lost(*_):
        raise OSError("the job was stopped here")

    with monkeypatch.context() as patch:
        patch.setattr(buckets, "_commit", lost)
        with pytest.raises(OSError):
            buckets.add(spark, root, rows, ["k"], ["n"], 1)
    assert _rows(buckets.read_store(spark, root)) == [("k", 1)]
    buckets.add(spark, root, rows, ["k"], ["n"], 1)
    assert _rows(buckets.read_store(spark, root)) == [("k", 2)]
