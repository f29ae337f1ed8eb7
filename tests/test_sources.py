"""Text sources on files the test writes."""

from __future__ import annotations

import gzip

from pyspark.sql import types as T

from clicksift.sources.text import scan_archive, scan_delimited, scan_text


def test_scan_text_and_archive(spark, tmp_path):
    folder = tmp_path / "logs"
    folder.mkdir()
    (folder / "20240101_00_c0001.log").write_text("a\nb\n", encoding="utf-8")
    with gzip.open(folder / "20240201_00_c0002.log.gz", "wt", encoding="utf-8") as fh:
        fh.write("c\n")
    assert sorted(r["line"] for r in scan_text(spark, str(folder)).collect()) == ["a", "b", "c"]
    tagged = sorted((r["file_name"][:6], r["line"]) for r in scan_archive(spark, str(folder)).collect())
    assert tagged == [("202401", "a"), ("202401", "b"), ("202402", "c")]


def test_scan_delimited_drops_wrong_arity(spark):
    # Made-up "name age" records, one malformed and one with a trailing separator.
    lines = spark.createDataFrame([("ann 30",), ("bob x",), ("carl 41 extra",), ("dora 22 ",)], "line string")
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("age", T.IntegerType())])
    got = sorted(tuple(r) for r in scan_delimited(lines, " ", schema).collect())
    assert got == [("ann", 30), ("bob", None), ("dora", 22)]
