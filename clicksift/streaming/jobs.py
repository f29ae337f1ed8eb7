"""Streaming jobs: parse and locate, running regional and moderator
counts, product totals, exports and per-batch word counts.

Every ``run_*`` function starts a query with an explicit checkpoint and
returns the ``StreamingQuery``; pass ``available_now=True`` to process
what is there and stop (the same code serves tests and backfills).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicksift.functions.localtime import DEFAULT_OFFSET_HOURS, MS_PER_DAY, local_day, offset_ms
from clicksift.operators import beacons as B
from clicksift.operators import export as X
from clicksift.operators import geo as G
from clicksift.operators import orders as O
from clicksift.operators import relational as R
from clicksift.sinks import buckets
from clicksift.sinks.jdbc import upsert_jdbc
from clicksift.sinks.keyed import child_dirs

REGION_KEY = ["country", "province", "day"]


def _start(writer, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def parse_and_locate(lines: DataFrame, prepared_ranges, keys: list[str] | None = None) -> DataFrame:
    """Stateless: good events with their location (a stream-static join
    against the broadcast range dimension).  ``keys`` are the parameters to
    parse, all if None."""
    return G.geo_enrich(B.good_events(B.parse_beacons(lines, keys=keys)), None, prepared=prepared_ranges)


def cached_ranges(ranges: DataFrame):
    """The range dimension listed by join key, both parts cached, so that
    each micro-batch joins it without recomputing it."""
    listed, marks = G.prepare_city_ranges(ranges)
    return listed.cache(), marks.cache()


def region_counts(located: DataFrame, offset_hours: float = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Running events per (country, province, local day) of events that
    carry an event type key.  No watermark: late lines still count toward
    their own day."""
    return (located.filter(B.has_param("en"))
            .groupBy("country", "province", local_day(F.col("ts_ms"), offset_hours).alias("day"))
            .agg(F.count(F.lit(1)).alias("events")))


def run_region_upsert(lines: DataFrame, prepared_ranges, store_root: str,
                      checkpoint: str, table: str | None = None, available_now: bool = False,
                      processing_time: str | None = "1 second",
                      jdbc: dict | None = None) -> StreamingQuery:
    """Upsert absolute running totals into a bucketed keyed store (one version
    per batch id, which rewrites only the buckets it touches) and let the view
    ``table`` show the newest one.

    ``jdbc`` (keys ``url``, ``table``, ``properties`` and optionally
    ``dialect``) also merges each batch's totals into a relational table
    keyed by day, country and province; absolute totals make a replayed
    batch harmless there too.
    """
    counts = region_counts(parse_and_locate(lines, prepared_ranges, ["en"]))

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()  # each reading would update the running counts again
        try:
            buckets.upsert(spark, store_root, batch, REGION_KEY, batch_id)
            if table:
                buckets.publish(spark, store_root, table)
            if jdbc:
                upsert_jdbc(batch.select("day", "country", "province", "events"), jdbc["url"], jdbc["table"],
                            ["day", "country", "province"], jdbc["properties"],
                            dialect=jdbc.get("dialect", "mysql"))
        finally:
            batch.unpersist()

    writer = counts.writeStream.outputMode("update").foreachBatch(sink)
    return _start(writer, checkpoint, available_now, processing_time)


def run_region_users(lines: DataFrame, prepared_ranges, store_root: str, checkpoint: str,
                     available_now: bool = False,
                     processing_time: str | None = "1 second") -> StreamingQuery:
    """Running distinct visitors per (country, province, local day).

    The stream's state holds every visitor seen in a region and day, so each
    batch brings only new ones, which are added to the stored counts.  There
    is no watermark: late lines count for their own day, and the state grows
    with the visitors.  It is spread over the shuffle partitions.
    """
    located = parse_and_locate(lines, prepared_ranges, ["en", "uuid"]).where(
        B.has_param("en") & B.param("uuid").isNotNull())
    visitors = located.select("country", "province", local_day(F.col("ts_ms")).alias("day"),
                              B.param("uuid").alias("uuid")).dropDuplicates()

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = batch.groupBy(*REGION_KEY).agg(F.count(F.lit(1)).alias("users"))
        buckets.add(batch.sparkSession, store_root, new, REGION_KEY, ["users"], batch_id)

    return _start(visitors.writeStream.outputMode("append").foreachBatch(sink), checkpoint,
                  available_now, processing_time)


def moderator_counts(events: DataFrame) -> DataFrame:
    """Running count of moderation events per moderator (no day, no
    de-duplication)."""
    return (events.filter((B.param("en") == "e_sx") & B.param("bc_person").isNotNull())
            .groupBy(B.param("bc_person").alias("bc_person")).agg(F.count(F.lit(1)).alias("events")))


def run_moderator_totals(lines: DataFrame, store_root: str, checkpoint: str,
                         available_now: bool = False,
                         processing_time: str | None = "1 second") -> StreamingQuery:
    counts = moderator_counts(B.good_events(B.parse_beacons(lines, keys=["en", "bc_person"])))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            buckets.upsert(batch.sparkSession, store_root, batch, ["bc_person"], batch_id)
        finally:
            batch.unpersist()

    return _start(counts.writeStream.outputMode("update").foreachBatch(sink), checkpoint,
                  available_now, processing_time)


def run_product_totals(lines: DataFrame, stored: DataFrame, store_root: str, checkpoint: str,
                       available_now: bool = False,
                       processing_time: str | None = "1 second") -> StreamingQuery:
    """Sum each batch of order lines per product and add the sums to the
    totals, which begin with ``stored``.  A replayed batch is not added twice."""
    parsed = O.parse_order_lines(lines)
    totals = (["product_id"], ["quantity", "amount"])
    buckets.add(lines.sparkSession, store_root, stored.select("product_id", "quantity", "amount"), *totals, 0)

    def sink(batch: DataFrame, batch_id: int) -> None:
        buckets.add(batch.sparkSession, store_root, O.product_sums(batch), *totals, batch_id + 1)

    return _start(parsed.writeStream.foreachBatch(sink), checkpoint, available_now, processing_time)


def run_event_export(lines: DataFrame, prepared_ranges, out_root: str, checkpoint: str,
                     available_now: bool = False,
                     processing_time: str | None = "1 second") -> StreamingQuery:
    """One JSON object per located event, one folder per batch id."""
    located = parse_and_locate(lines, prepared_ranges)
    rendered = located.select(F.to_json(X.sorted_params(X.enriched_params(located))).alias("json"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").text(os.path.join(out_root, f"batch_id={batch_id}"))

    return _start(rendered.writeStream.foreachBatch(sink), checkpoint, available_now, processing_time)


def run_parse_enrich(lines: DataFrame, prepared_ranges, out_path: str, checkpoint: str,
                     available_now: bool = False,
                     processing_time: str | None = "1 second") -> StreamingQuery:
    """Append located events to a Parquet table (exactly once through the
    file sink's log)."""
    located = parse_and_locate(lines, prepared_ranges).select(
        "file_name", "ip", "ts_ms", "country", "province", "city")
    writer = located.writeStream.format("parquet").option("path", out_path).outputMode("append")
    return _start(writer, checkpoint, available_now, processing_time)


def event_type_counts(lines: DataFrame) -> DataFrame:
    return (B.good_events(B.parse_beacons(lines, keys=["en"])).groupBy(B.param("en").alias("en"))
            .agg(F.count(F.lit(1)).alias("events")))


def union_feeds(feeds: list[DataFrame]) -> DataFrame:
    """Merge distinct feeds (each line arrives on one feed only)."""
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f)
    return out


def run_snapshots(counts: DataFrame, out_root: str, checkpoint: str, available_now: bool = False,
                  processing_time: str | None = "1 second") -> StreamingQuery:
    """A complete snapshot of running counts per batch id."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_root, f"batch_id={batch_id}"))

    return _start(counts.writeStream.outputMode("complete").foreachBatch(sink), checkpoint,
                  available_now, processing_time)


def run_ranked_regions(lines: DataFrame, prepared_ranges, out_root: str, checkpoint: str,
                       available_now: bool = False,
                       processing_time: str | None = "1 second") -> StreamingQuery:
    """After every batch, the complete running table ranked by events
    (descending; ties by country, province, day), one folder per batch."""
    counts = region_counts(parse_and_locate(lines, prepared_ranges, ["en"]))

    def sink(batch: DataFrame, batch_id: int) -> None:
        ranked = R.global_position(batch, [F.desc("events"), F.asc("country"), F.asc("province"),
                                           F.asc("day")], name="rank")
        ranked.withColumn("rank", F.col("rank").cast("int")).write.mode("overwrite").parquet(
            os.path.join(out_root, f"batch_id={batch_id}"))

    return _start(counts.writeStream.outputMode("complete").foreachBatch(sink), checkpoint,
                  available_now, processing_time)


def run_region_snapshots(lines: DataFrame, prepared_ranges, out_root: str,
                         checkpoint: str, available_now: bool = False,
                         processing_time: str | None = "1 second") -> StreamingQuery:
    """A complete snapshot of the running regional counts per batch id."""
    counts = region_counts(parse_and_locate(lines, prepared_ranges, ["en"]))
    return run_snapshots(counts, out_root, checkpoint, available_now, processing_time)


def windowed_region_counts(located: DataFrame, watermark: str = "4 days",
                           offset_hours: int = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Daily regional counts over event-time windows that start at local
    midnight.  The watermark closes a day once event time has moved
    ``watermark`` past its end; its state is then dropped and later lines
    for it are ignored (Spark drops late lines by the watermark of the
    previous micro-batch, so a closing day can still take lines of the
    batch that closes it).  The default is longer than the three days that
    lines are known to take."""
    shift = f"{(24 - offset_hours) % 24} hours"
    ev = located.filter(B.has_param("en")).withWatermark("ts", watermark)
    return (ev.groupBy("country", "province", F.window("ts", "1 day", "1 day", shift).alias("w"))
            .agg(F.count(F.lit(1)).alias("events"))
            .select("country", "province", local_day(F.unix_millis(F.col("w.start")), offset_hours).alias("day"),
                    "events"))


def run_windowed_region_counts(lines: DataFrame, prepared_ranges, store_root: str,
                               checkpoint: str, watermark: str = "4 days",
                               available_now: bool = False,
                               processing_time: str | None = "1 second") -> StreamingQuery:
    """Keep the counts of all days, open ones included, in a keyed store; the
    watermark bounds the state, not the report."""
    counts = windowed_region_counts(parse_and_locate(lines, prepared_ranges, ["en"]), watermark)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            buckets.upsert(batch.sparkSession, store_root, batch, REGION_KEY, batch_id)
        finally:
            batch.unpersist()

    return _start(counts.writeStream.outputMode("update").foreachBatch(sink), checkpoint,
                  available_now, processing_time)


def run_batch_word_counts(texts: DataFrame, text_col: str, out_root: str, checkpoint: str,
                          available_now: bool = False,
                          processing_time: str | None = "1 second") -> StreamingQuery:
    """Counts of non-empty words within each micro-batch, one folder per
    batch id."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        (R.word_counts(batch, text_col).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").parquet(os.path.join(out_root, f"batch_id={batch_id}")))

    return _start(texts.writeStream.foreachBatch(sink), checkpoint, available_now, processing_time)


#: How far a line's arrival and its event time may lie apart for it to count.
TIME_LIMIT_MS = 7 * 86_400_000
#: ``file_name`` of the row that tells a stream that no more lines will come.
END_OF_INPUT = "~end"
FAR_FUTURE_MS = 32_503_680_000_000  # the year 3000


def arrival_ms(file_name: Column, offset_hours: float = DEFAULT_OFFSET_HOURS) -> Column:
    """Start of the local hour that begins a collector file's name, NULL if none does."""
    hour = F.try_to_timestamp(F.substring(file_name, 1, 11), F.lit("yyyyMMdd_HH"))
    return F.unix_millis(hour) - offset_ms(offset_hours)


def in_time(limit_ms: int = TIME_LIMIT_MS) -> Column:
    """Whether a parsed line arrived within ``limit_ms`` of its event time."""
    return F.coalesce(F.abs(arrival_ms(F.col("file_name")) - F.col("ts_ms")) <= limit_ms, F.lit(False))


def run_distinct_events(lines: DataFrame, out_root: str, checkpoint: str, limit_ms: int = TIME_LIMIT_MS,
                        available_now: bool = False, processing_time: str | None = "1 minute") -> StreamingQuery:
    """Append every good line that is in time once to a table by event day,
    however often collectors send it, with the first file that holds it.

    A repeated line has the same event time, so a batch is compared with the
    days of its own events only: nothing older has to be remembered, and there
    is no other state.  Lines come in the order of their file names.  A
    replayed batch writes its own folders again and looks only at those before.
    """
    parsed = B.parse_beacons(lines, keep_line=True, keys=[])
    events = B.good_events(parsed).where(in_time(limit_ms)).select(
        "line", "ts_ms", "file_name", F.floor(F.col("ts_ms") / MS_PER_DAY).cast("int").alias("utc_day"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.groupBy("utc_day", "ts_ms", "line").agg(F.min("file_name").alias("file_name")).persist()
        try:
            first, last = new.agg(F.min("utc_day"), F.max("utc_day")).first()
            if first is None:
                return
            fresh = new
            if child_dirs(spark, out_root):
                seen = read_distinct_events(spark, out_root).where(
                    F.col("utc_day").between(first, last) & (F.col("batch") < batch_id))
                fresh = new.join(seen.select("ts_ms", "line"), ["ts_ms", "line"], "left_anti")
            (fresh.write.mode("overwrite").partitionBy("utc_day")
             .parquet(os.path.join(out_root, f"batch={batch_id}")))
        finally:
            new.unpersist()

    return _start(events.writeStream.foreachBatch(sink), checkpoint, available_now, processing_time)


def read_distinct_events(spark: SparkSession, root: str) -> DataFrame:
    """The table of ``run_distinct_events``; ``utc_day`` and ``batch`` are its folders."""
    return spark.read.schema("line string, ts_ms long, file_name string, batch long, utc_day int").parquet(root)


def run_closed_sessions(lines: DataFrame, out_path: str, checkpoint: str, gap_ms: int = 1_800_000,
                        limit_ms: int = TIME_LIMIT_MS, available_now: bool = False,
                        processing_time: str | None = "1 minute") -> StreamingQuery:
    """Append every device session once, when no line that is in time can
    extend it any more, as ``operators.sessions.split_by_gap`` would give it.

    An event may lie ``limit_ms`` after its arrival and another as far before
    it, so the watermark follows the latest event by twice that; the state of
    older sessions is dropped.  Lines come in the order of their file names.  A
    row with the file name ``END_OF_INPUT`` closes what is still open; nothing
    can be added after it.
    """
    end = F.col("file_name") == END_OF_INPUT
    parsed = B.parse_beacons(lines, keys=["uuid"]).select(
        F.when(end, F.timestamp_millis(F.lit(FAR_FUTURE_MS))).when(F.col("parse_error").isNull() & in_time(limit_ms),
                                                                   F.col("ts")).alias("ts"),
        "ts_ms", F.when(end, END_OF_INPUT).otherwise(B.param("uuid")).alias("uuid"))
    # The last row's own session stays open for good.
    sessions = (parsed.where(F.col("ts").isNotNull() & (F.col("uuid") != ""))
                .withWatermark("ts", f"{2 * limit_ms} milliseconds")
                .groupBy("uuid", F.session_window("ts", f"{gap_ms} milliseconds"))
                .agg(F.min("ts_ms").alias("start_ms"), F.max("ts_ms").alias("end_ms"), F.count(F.lit(1)).alias("events"))
                .select("uuid", "start_ms", "end_ms", (F.col("end_ms") - F.col("start_ms")).alias("length_ms"), "events"))
    return _start(sessions.writeStream.format("parquet").option("path", out_path).outputMode("append"), checkpoint,
                  available_now, processing_time)
