"""Reports that keep what they have learned in a store and answer from it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksift.functions.localtime import local_day
from clicksift.operators import regression as REG
from clicksift.operators import feeds, linking, moderation, session_trends, visitor_sets
from clicksift.operators import sessions as S
from clicksift.operators.beacons import param
from clicksift.plans import beacon_queries
from clicksift.plans.inputs import beacon_lines, events, located_events
from clicksift.session import scratch_path
from clicksift.sinks import buckets
from clicksift.sinks.scratch import ScratchTable
from clicksift.sources.catalog import insert_table, table_sql
from clicksift.sources.tables import read_table

REGION_KEY = ["country", "province", "day"]


def region_report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regional report brought up to date by one batch per day of arrival,
    with the count of each changed key before and after each batch."""
    arrival = F.try_to_date(F.substr("file_name", F.lit(1), F.lit(8)), "yyyyMMdd")
    located = located_events(spark, data_dir, keys=["en"]).withColumn("arrival_day", arrival)
    folder, store = scratch_path(spark, "region-batches"), scratch_path(spark, "region-store")
    counted = (located.where(F.map_contains_key("params", F.lit("en")))
               .groupBy("arrival_day", "country", "province", local_day(F.col("ts_ms")).alias("day"))
               .agg(F.count(F.lit(1)).alias("events")))
    counted.repartition("arrival_day").write.parquet(folder)
    batches = spark.read.parquet(folder)
    days = [row[0] for row in batches.select("arrival_day").distinct().orderBy("arrival_day").collect()]
    for version, day in enumerate(days):
        batch = batches.where(F.col("arrival_day").eqNullSafe(F.lit(day)))
        buckets.add(spark, store, batch.select(*REGION_KEY, "events"), REGION_KEY, ["events"], version, buckets=8)
    changes = buckets.read_changes(spark, store)
    if changes is None:
        return batches.select("arrival_day", *REGION_KEY, F.col("events").alias("old_events"),
                              F.col("events").alias("new_events"))
    arrived = F.get(F.array(*[F.lit(day).cast("date") for day in days]), F.col(buckets.CHANGED).cast("int"))
    return changes.select(arrived.alias("arrival_day"), *REGION_KEY, "old_events", F.col("events").alias("new_events"))


def rolling_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visitors of the last 1, 7 and 30 days for every day."""
    visits = events(spark, data_dir, keys=["uuid"]).select(
        local_day(F.col("ts_ms")).alias("day"), param("uuid").alias("uuid")).where("uuid IS NOT NULL")
    store = scratch_path(spark, "visitor-sets")
    visitor_sets.store_visitors(visits, store)
    return visitor_sets.rolling_visitors(spark, store)


def session_length_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and extreme session lengths of the last 1, 7 and 30 days for every day."""
    store = scratch_path(spark, "session-summaries")
    session_trends.daily_summaries(S.session_lengths(events(spark, data_dir, keys=["sessionId"]))).write.parquet(store)
    return session_trends.length_trend(spark.read.parquet(store))


def quality_regression_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality model after each of three batches of samples, told apart by
    the length of their lines."""
    samples = REG.parse_samples(read_table(spark, data_dir, "quality_samples"))
    store = scratch_path(spark, "quality-sums")
    for batch in (1, 2, 3):
        REG.learn_batch(samples.where(F.char_length("line") % 3 == batch - 1), store, batch)
    return reduce(DataFrame.unionByName, [REG.stored_coefficients(spark, store, batch) for batch in (1, 2, 3)])


#: Per month of the table ``{table}``: its users by when they were last seen
#: before, and those of the month before who stayed away.
TURNOVER = """
WITH seen AS (
  SELECT to_date(month, 'yyyyMM') AS m,
         lag(to_date(month, 'yyyyMM')) OVER (PARTITION BY user_id ORDER BY month) AS before
  FROM {table}),
counts AS (
  SELECT m, count(*) AS users, count_if(before IS NULL) AS new_users,
         count_if(before = add_months(m, -1)) AS kept_users,
         count_if(before < add_months(m, -1)) AS regained_users
  FROM seen GROUP BY m),
months AS (SELECT explode(sequence(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM counts),
filled AS (
  SELECT m, coalesce(users, 0) AS users, coalesce(new_users, 0) AS new_users,
         coalesce(kept_users, 0) AS kept_users, coalesce(regained_users, 0) AS regained_users
  FROM months LEFT JOIN counts USING (m))
SELECT date_format(m, 'yyyyMM') AS month, users, new_users, kept_users, regained_users,
       coalesce(lag(users) OVER (ORDER BY m) - kept_users, 0) AS lost_users
FROM filled
"""


def monthly_user_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users gained, kept, regained and lost each month, from the warehouse
    table of monthly users.  Loading a month again replaces it."""
    path = scratch_path(spark, "monthly-users")
    table = "monthly_users_" + path.rsplit("-", 1)[1]
    insert_table(beacon_queries.monthly_users_load(spark, data_dir).select("user_id", "month"), table, ["month"], path)
    return table_sql(spark, {}, TURNOVER.format(table=table))


def frequent_viewing_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths of two to five contents that at least five sessions follow."""
    return S.frequent_paths(events(spark, data_dir, keys=beacon_queries.CONTENT_SESSION_KEYS), least_sessions=5)


def content_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long viewers stay with each content."""
    return S.watch_time(events(spark, data_dir, keys=beacon_queries.CONTENT_SESSION_KEYS))


def linked_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices and accounts by the groups in which they were used together, to
    count people instead of devices."""
    return linking.linked_identities(events(spark, data_dir, keys=["uuid", "userId"]))


def auditor_totals_reconcile(spark: SparkSession, data_dir: str, repairs: str | None = None) -> DataFrame:
    """Moderators' stored daily totals beside a recount from the lines.  Those
    that are not equal are also written to the new folder ``repairs``."""
    compared = ScratchTable(moderation.reconcile_totals(beacon_queries.auditor_daily_report(spark, data_dir),
                                                        read_table(spark, data_dir, "auditor_cells")), "totals").table
    compared.where("status != 'equal'").write.parquet(repairs or scratch_path(spark, "total-repairs"))
    return compared


def feed_ledger(spark: SparkSession, data_dir: str, lines_per_batch: int = 1_000_000) -> DataFrame:
    """What was read of each collector's files from February 2024 on: their
    first and last positions in the feed, and their good events."""
    folder, ledger = scratch_path(spark, "feeds"), scratch_path(spark, "feed-ledger")
    # Sorted by position, so that a batch reads only its part of the files.
    (feeds.with_positions(beacon_lines(spark, data_dir)).repartitionByRange("collector", "pos")
     .sortWithinPartitions("collector", "pos").write.parquet(folder))
    positioned = spark.read.parquet(folder)
    starts = feeds.first_positions(positioned, "20240201")
    while feeds.read_on(positioned, starts, ledger, lines_per_batch):
        pass
    found = buckets.read_store(spark, ledger)
    if found is None:
        found = positioned.where("false").select(*feeds.KEY, F.col("pos").alias("lines"), F.col("pos").alias("events"))
    return found.select("collector", "file_name", "from_pos", (F.col("from_pos") + F.col("lines")).alias("to_pos"), "events")
