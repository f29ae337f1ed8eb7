"""Calendar enrichment of event times at a fixed local offset."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksift.functions.localtime import DEFAULT_OFFSET_HOURS, day_start_ms, format_local, local_day

DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def event_days(events: DataFrame, offset_hours: float = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Distinct local days that have events."""
    return events.select(local_day(F.col("ts_ms"), offset_hours).alias("day")).distinct()


def time_formats(events: DataFrame, offset_hours: float = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Each distinct event time as local 'yyyy-MM-dd', 'yyyyMMdd' and
    'yyyy-MM-dd HH:mm:ss.SSS' text (zero-padded milliseconds)."""
    ts = events.select("ts_ms").distinct()
    t = F.col("ts_ms")
    return ts.select("ts_ms", format_local(t, "yyyy-MM-dd", offset_hours).alias("day_text"),
                     format_local(t, "yyyyMMdd", offset_hours).alias("day_compact"),
                     format_local(t, "yyyy-MM-dd HH:mm:ss.SSS", offset_hours).alias("full_text"))


def parse_dates(values: DataFrame, col: str, offset_hours: float = DEFAULT_OFFSET_HOURS,
                pattern: str = "yyyy-MM-dd", shape: str = DATE_SHAPE) -> DataFrame:
    """Shape check (``dddd-dd-dd`` by default) and epoch ms of local
    midnight of dates that exist; impossible dates (2023-02-29, month 13)
    give NULL, as parsing is strict."""
    text = F.col(col)
    shape_ok = F.coalesce(text.rlike(shape), F.lit(False))
    day = F.when(shape_ok, F.try_to_date(text, pattern))
    return values.select(text.alias(col), shape_ok.alias("shape_ok"),
                         day_start_ms(day, offset_hours).alias("exp_ms"))


def sunday_week_number(day: Column) -> Column:
    """Week of the year with weeks running Sunday to Saturday and week 1
    holding 1 January: the day-of-year of the Saturday ending the week,
    taken in its own year, gives the week."""
    saturday = F.date_add(day, F.lit(7) - F.dayofweek(day))
    return (F.floor((F.dayofyear(saturday) - 1) / 7) + 1).cast("int")


def calendar_attributes(days: DataFrame, col: str = "day") -> DataFrame:
    d = F.col(col)
    return days.select(d, F.year(d).alias("year"), F.quarter(d).alias("quarter"),
                       F.month(d).alias("month"), sunday_week_number(d).alias("week"),
                       F.dayofmonth(d).alias("day_of_month"))


def _offsets(days: DataFrame, offsets) -> DataFrame:
    return days.withColumn("offset", F.explode(F.array(*[F.lit(int(o)) for o in offsets])))


def week_bounds(days: DataFrame, offsets=(-1, 0, 1), col: str = "day") -> DataFrame:
    """Sunday-to-Saturday bounds of this week shifted by ``offset`` weeks."""
    d = F.col(col)
    out = _offsets(days, offsets)
    start = F.date_add(F.date_sub(d, F.dayofweek(d) - 1), F.col("offset") * 7)
    return out.select(d, "offset", start.alias("week_start"), F.date_add(start, 6).alias("week_end"))


def month_bounds(days: DataFrame, offsets=(-1, 0, 1), col: str = "day") -> DataFrame:
    """First day of this month shifted by ``offset`` months."""
    d = F.col(col)
    out = _offsets(days, offsets)
    return out.select(d, "offset", F.add_months(F.trunc(d, "month"), F.col("offset")).alias("month_start"))


def select_relative_day(events: DataFrame, as_of: str | dt.date, offset: int,
                        offset_hours: float = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Events of the local day ``as_of + offset`` days.  On an event table
    partitioned by day the same predicate prunes partitions."""
    target = _as_date(as_of) + dt.timedelta(days=offset)
    return events.filter(local_day(F.col("ts_ms"), offset_hours) == F.lit(target))


def date_spine(spark, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Every day between two dates, both included, in either order."""
    a, b = sorted([_as_date(start), _as_date(end)])
    return spark.range(1).select(F.explode(F.sequence(F.lit(a), F.lit(b))).alias("day"))


def daily_counts_on_spine(events: DataFrame, spine: DataFrame,
                          offset_hours: float = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Events per day of the spine, 0 on days without events."""
    counts = events.groupBy(local_day(F.col("ts_ms"), offset_hours).alias("day")).agg(
        F.count(F.lit(1)).alias("events"))
    return spine.join(counts, "day", "left").select(
        "day", F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events"))
