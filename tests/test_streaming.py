"""Streaming jobs: restart from a checkpoint, replayed batches, stream
equals batch."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clicksift.operators import orders as O
from clicksift.plans import beacon_queries
from clicksift.sinks import buckets
from clicksift.streaming import jobs
from clicksift.streaming import sources as src


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_region_upsert_survives_restart(spark, small_dir, tmp_path):
    lines = spark.read.parquet(os.path.join(small_dir, "beacon_lines.parquet"))
    cut = sorted(r["file_name"] for r in lines.select("file_name").distinct().collect())
    middle = cut[len(cut) // 2]
    incoming = str(tmp_path / "incoming")
    lines.filter(F.col("file_name") < middle).coalesce(2).write.parquet(os.path.join(incoming, "part1"))
    ranges = jobs.cached_ranges(spark.read.parquet(os.path.join(small_dir, "ip_city_ranges.parquet")))
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    stream = src.line_files(spark, incoming + "/*", max_files_per_trigger=1)
    jobs.run_region_upsert(stream, ranges, store, ckpt, table="stream_region_test",
                           available_now=True).awaitTermination()
    first_versions = buckets.versions(spark, store)
    assert first_versions
    # More files arrive; the restarted query continues from its checkpoint.
    lines.filter(F.col("file_name") >= middle).coalesce(2).write.parquet(os.path.join(incoming, "part2"))
    stream = src.line_files(spark, incoming + "/*", max_files_per_trigger=1)
    jobs.run_region_upsert(stream, ranges, store, ckpt, table="stream_region_test",
                           available_now=True).awaitTermination()
    versions = buckets.versions(spark, store)
    assert versions[-1] > first_versions[-1]
    got = _rows(buckets.read_store(spark, store).select("country", "province", "day", "events"))
    assert got == _rows(beacon_queries.region_daily_report(spark, small_dir))
    assert _rows(spark.table("stream_region_test").select("country", "province", "day", "events")) == got


def test_product_totals_stream(spark, tmp_path):
    folder = str(tmp_path / "orders")
    # Made-up order lines, including malformed ones and a repeated line.
    rows = ["1 P1 2 100", "2 P2 1 50", "bad line", "3 P1 x 1", "4 P3 5 10 extra", "2 P2 1 50", " 5 P1 1 1"]
    for i, chunk in enumerate([rows[:3], rows[3:]]):
        spark.createDataFrame([(x,) for x in chunk], "line string").coalesce(1).write.parquet(f"{folder}/b{i}")
    stored = spark.createDataFrame([("P1", 10, 1000), ("P9", 1, 1)], "product_id string, quantity long, amount long")
    stream = spark.readStream.schema("line string").option("maxFilesPerTrigger", "1").parquet(folder + "/*")
    root = str(tmp_path / "totals")
    jobs.run_product_totals(stream, stored, root, str(tmp_path / "ckpt"), available_now=True).awaitTermination()
    got = {r["product_id"]: (r["quantity"], r["amount"]) for r in buckets.read_store(spark, root).collect()}
    assert got == {"P1": (12, 1100), "P2": (2, 100), "P9": (1, 1)}
    parsed = O.parse_order_lines(spark.createDataFrame([(x,) for x in rows], "line string"))
    assert parsed.count() == 3


def test_windowed_counts_drop_late_lines_after_watermark(spark, small_dir, tmp_path):
    # Made-up beacon lines from one address, written as files taken in
    # order: day A, then two files five days later (the watermark used to
    # drop late lines is the one of the previous batch, so it passes A after
    # the second of them), then a late line for day A, which must be ignored
    # because A is closed.
    day_a = 1704067200  # 2024-01-01 08:00 local
    files = [
        [f"1.0.0.1^A{day_a + i}.000^A/b.gif?en=e_pv" for i in range(3)],
        [f"1.0.0.1^A{day_a + 5 * 86400}.000^A/b.gif?en=e_pv"],
        [f"1.0.0.1^A{day_a + 5 * 86400 + 1}.000^A/b.gif?en=e_pv"],
        [f"1.0.0.1^A{day_a + 60}.000^A/b.gif?en=e_pv"],
    ]
    folder = tmp_path / "lines"
    for i, lines in enumerate(files):
        df = spark.createDataFrame([(f"2024010{i + 1}_00_c0001.log", x) for x in lines], "file_name string, line string")
        df.coalesce(1).write.parquet(str(folder / f"f{i}"))
        for name in os.listdir(folder / f"f{i}"):
            os.utime(folder / f"f{i}" / name, (1_600_000_000 + i, 1_600_000_000 + i))
    ranges = jobs.cached_ranges(spark.read.parquet(os.path.join(small_dir, "ip_city_ranges.parquet")))
    stream = src.line_files(spark, str(folder) + "/*", max_files_per_trigger=1)
    out = str(tmp_path / "out")
    jobs.run_windowed_region_counts(stream, ranges, out, str(tmp_path / "ckpt"), watermark="1 day",
                                    available_now=True).awaitTermination()
    got = {r["day"].isoformat(): r["events"] for r in buckets.read_store(spark, out).collect()}
    assert got == {"2024-01-01": 3, "2024-01-06": 2}


HOUR = 3_600_000


def _stream(spark, folder, files):
    """A stream that takes one made-up file of (file_name, line) rows at a time, in order."""
    for i, rows in enumerate(files):
        path = folder / f"f{i}"
        if not path.exists():
            spark.createDataFrame(rows, src.LINE_SCHEMA).coalesce(1).write.parquet(str(path))
            for name in os.listdir(path):
                os.utime(path / name, (1_600_000_000 + i, 1_600_000_000 + i))
    return src.line_files(spark, str(folder) + "/*", max_files_per_trigger=1)


def _beacon(ms, uuid="d1", n=0):
    return f"1.0.0.1^A{ms // 1000}.{ms % 1000:03d}^A/b.gif?en=e_pv&uuid={uuid}&n={n}"


def _files():
    start = 1704067200000  # 2024-01-01 08:00 local
    name = lambda hours: "202401%02d_%02d_c1.log" % (1 + (8 + hours) // 24, (8 + hours) % 24)
    late = _beacon(start + 1_800_000, n=2)  # joins what comes before and after
    return [
        [(name(0), _beacon(start)), (name(0), _beacon(start)), (name(0), "bad"), (name(0), _beacon(start, "d2"))],
        [(name(1), _beacon(start + HOUR)), (name(1), _beacon(start)), (name(1), _beacon(start - 200 * HOUR))],
        [(name(30), late), (name(31), late), (name(30), _beacon(start + 1, "")), (name(30), _beacon(start + 190 * HOUR))],
        [(name(400), _beacon(start + 400 * HOUR)), (name(400), _beacon(start + 400 * HOUR + 1_800_001))],
        [(name(420), _beacon(start + 420 * HOUR)), (name(420), late)],
    ], start, name


def test_resent_lines_count_once_also_after_a_restart(spark, tmp_path):
    files, start, name = _files()
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for known in (2, 5):
        jobs.run_distinct_events(_stream(spark, tmp_path / "in", files[:known]), out, checkpoint,
                                 available_now=True).awaitTermination()
    got = sorted((r["ts_ms"] - start, r["file_name"], r["line"]) for r in jobs.read_distinct_events(spark, out).collect())
    want = [(0, name(0), _beacon(start)), (0, name(0), _beacon(start, "d2")), (1, name(30), _beacon(start + 1, "")),
            (1_800_000, name(30), _beacon(start + 1_800_000, n=2)), (HOUR, name(1), _beacon(start + HOUR)),
            (190 * HOUR, name(30), _beacon(start + 190 * HOUR)), (400 * HOUR, name(400), _beacon(start + 400 * HOUR)),
            (400 * HOUR + 1_800_001, name(400), _beacon(start + 400 * HOUR + 1_800_001)),
            (420 * HOUR, name(420), _beacon(start + 420 * HOUR))]
    assert got == sorted(want)


def test_sessions_close_once_also_after_a_restart(spark, tmp_path):
    files, start, name = _files()
    files.append([(jobs.END_OF_INPUT, "")])
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "ckpt")
    closed = []
    for known in (2, 5, 6):
        jobs.run_closed_sessions(_stream(spark, tmp_path / "in", files[:known]), out, checkpoint,
                                 available_now=True).awaitTermination()
        rows = spark.read.schema("uuid string, start_ms long, end_ms long, events long").parquet(out).collect()
        closed.append(sorted((r["uuid"], r["start_ms"] - start, r["end_ms"] - start, r["events"]) for r in rows))
    first = [("d1", 0, HOUR, 6), ("d2", 0, 0, 1)]  # three copies, an hour later, and the two late ones between
    assert closed[0] == [] and set(closed[1]) <= set(closed[2])
    assert closed[2] == sorted([*first, ("d1", 190 * HOUR, 190 * HOUR, 1), ("d1", 400 * HOUR, 400 * HOUR, 1),
                                ("d1", 400 * HOUR + 1_800_001, 400 * HOUR + 1_800_001, 1),
                                ("d1", 420 * HOUR, 420 * HOUR, 1)])
