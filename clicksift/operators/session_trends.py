"""Session lengths over any span of days from one small summary per day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksift.functions.localtime import DEFAULT_OFFSET_HOURS, local_day

#: Size of a summary.  Ranks are off by about 0.3 % of the sessions at most;
#: days with fewer sessions than this are kept whole.
SUMMARY_SIZE = 1000


def daily_summaries(lengths: DataFrame, offset_hours: float = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Per local day on which sessions start: their number and a quantile sketch of their lengths."""
    return (lengths.groupBy(local_day(F.col("start_ms"), offset_hours).alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.kll_sketch_agg_bigint("length_ms", F.lit(SUMMARY_SIZE)).alias("summary")))


def length_trend(summaries: DataFrame, spans: Sequence[int] = (1, 7, 30), qs: Sequence[float] = (0.5, 0.9, 0.99)
                 ) -> DataFrame:
    """For every day and span of days that ends with it: the number of sessions
    and quantiles of their length.  Spans without sessions give no row."""
    ends = summaries.agg(F.max("day").alias("_last"))
    spread = (summaries.crossJoin(F.broadcast(ends))
              .withColumn("span_days", F.explode(F.array(*[F.lit(span) for span in spans])))
              .withColumn("day", F.explode(F.sequence("day", F.least("_last", F.date_add("day", F.col("span_days") - 1))))))
    merged = spread.groupBy("day", "span_days").agg(
        F.sum("sessions").alias("sessions"), F.kll_merge_agg_bigint("summary", F.lit(SUMMARY_SIZE)).alias("summary"))
    quantiles = F.explode(F.array(*[F.struct(
        F.lit(float(q)).alias("q"), F.kll_sketch_get_quantile_bigint("summary", F.lit(float(q))).alias("length_ms"))
        for q in qs]))
    return merged.select("day", "span_days", "sessions", quantiles.alias("x")).select(
        "day", "span_days", "x.q", "sessions", "x.length_ms")
