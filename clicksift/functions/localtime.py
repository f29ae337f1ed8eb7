"""Epoch-millisecond arithmetic for a fixed local offset.

Reports are cut at local midnight of a fixed UTC offset (UTC+8 for the
beacon data).  Working on epoch milliseconds keeps every expression
independent of the session time zone and inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
DEFAULT_OFFSET_HOURS = 8
# The end of 9999-12-30 (UTC): dates end a day later, which leaves room for
# any offset.
LAST_MS = 253_402_214_399_999


def offset_ms(offset_hours: float = DEFAULT_OFFSET_HOURS) -> int:
    return int(round(offset_hours * MS_PER_HOUR))


def epoch_seconds_text_to_ms(text: Column) -> Column:
    """'<digits>[.<digits>]' epoch seconds to floor(value * 1000) ms.

    Exact: the integer part and the first three fraction digits are read
    as text, so no binary floating point rounding takes place.  Text of
    another shape, or a time after 9999-12-30, gives NULL.
    """
    ok = text.rlike(r"^[0-9]+(\.[0-9]+)?\z")
    whole = F.regexp_extract(text, r"^([0-9]+)", 1)
    frac = F.rpad(F.regexp_extract(text, r"\.([0-9]+)$", 1), 3, "0")
    value = F.try_add(F.try_multiply(whole.try_cast("long"), F.lit(1000)),
                      frac.cast("long"))
    return F.when(ok & (value <= LAST_MS), value)


def local_day(ts_ms: Column, offset_hours: float = DEFAULT_OFFSET_HOURS) -> Column:
    """Calendar date at the fixed offset of an epoch-ms instant."""
    days = F.floor((ts_ms + F.lit(offset_ms(offset_hours))) / F.lit(MS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def local_hour(ts_ms: Column, offset_hours: float = DEFAULT_OFFSET_HOURS) -> Column:
    """Hour 0-23 at the fixed offset of an epoch-ms instant."""
    within = F.pmod(ts_ms + F.lit(offset_ms(offset_hours)), F.lit(MS_PER_DAY))
    return F.floor(within / F.lit(MS_PER_HOUR)).cast("int")


def local_wall_clock(ts_ms: Column, offset_hours: float = DEFAULT_OFFSET_HOURS) -> Column:
    """Local wall-clock time as TIMESTAMP_NTZ (no zone attached)."""
    return F.timestamp_add("MILLISECOND", ts_ms + F.lit(offset_ms(offset_hours)),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def format_local(ts_ms: Column, pattern: str, offset_hours: float = DEFAULT_OFFSET_HOURS) -> Column:
    """Local time text in any datetime pattern (for example 'yyyy-MM-dd',
    'yyyyMMdd' or 'yyyy-MM-dd HH:mm:ss.SSS'; 'SSS' is zero-padded
    milliseconds)."""
    return F.date_format(local_wall_clock(ts_ms, offset_hours), pattern)


def day_start_ms(day: Column, offset_hours: float = DEFAULT_OFFSET_HOURS) -> Column:
    """Epoch ms of local midnight starting ``day``."""
    return F.unix_date(day).cast("long") * F.lit(MS_PER_DAY) - F.lit(offset_ms(offset_hours))


def ms_to_timestamp(ts_ms: Column) -> Column:
    return F.timestamp_millis(ts_ms)


def month_text(day: Column) -> Column:
    """'yyyy-MM' of a date."""
    return F.date_format(day, "yyyy-MM")
