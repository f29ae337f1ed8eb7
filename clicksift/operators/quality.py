"""Quality gate for one reporting day of raw beacon lines.

Each line is checked against ordered rules; the first rule it breaks is
its reason, and a line that breaks none is valid:

1. ``format``  - blank, or fewer than three ``^A``-separated fields;
2. ``day``     - the time is not epoch seconds, or falls on another local day;
3. ``request`` - the request is not ``/b.gif?`` followed by a non-blank query;
4. ``uuid``    - the device id is missing, longer than 50 characters when
   trimmed, or holds punctuation other than '-';
5. ``app``     - ``appid`` or ``clienttype`` is not exactly 1, 2 or 3.

Parameter keys are compared lower-cased; a later piece overwrites an
earlier one, and a piece without '=' is a key with an empty value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksift.functions.localtime import DEFAULT_OFFSET_HOURS, epoch_seconds_text_to_ms, local_day
from clicksift.functions.params import last_piece_value
from clicksift.functions.text import BEACON_SEPARATOR_REGEX, is_blank, split_all, strip_ws

BEACON_PATH_PREFIX = "/b.gif?"
# Characters a device id must not contain ('-' is allowed, '_' is not).
UUID_FORBIDDEN = r"""[~!/@#$%^&*()_=+|\[\]{};:'",<.>?\\]"""
UUID_MAX_LENGTH = 50
ALLOWED_CODES = ["1", "2", "3"]


def quality_gate(lines: DataFrame, day: str | dt.date, line_col: str = "line",
                 offset_hours: float = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """One row per input line with ``valid`` and the first failing ``reason``."""
    day_lit = F.lit(day if isinstance(day, dt.date) else dt.date.fromisoformat(day))
    line = F.col(line_col)
    staged = lines.withColumn("_f", split_all(line, BEACON_SEPARATOR_REGEX))
    fields = F.col("_f")
    time_text = strip_ws(F.get(fields, 1))
    ts_ms = epoch_seconds_text_to_ms(time_text)
    request = F.get(fields, 2)
    rest = F.substr(request, F.lit(len(BEACON_PATH_PREFIX) + 1))
    # Only three keys matter, so their last values are read straight from
    # the query text (keys compared lower-cased) instead of building a map.
    staged = staged.select("*", *[
        F.when(request.startswith(BEACON_PATH_PREFIX), last_piece_value(rest, k)).alias(f"_{k}")
        for k in ("uuid", "appid", "clienttype")])
    uuid = F.col("_uuid")
    bad_uuid = (uuid.isNull() | (F.length(strip_ws(uuid)) > UUID_MAX_LENGTH) | uuid.rlike(UUID_FORBIDDEN))
    bad_app = (~F.coalesce(F.col("_appid").isin(*ALLOWED_CODES), F.lit(False))
               | ~F.coalesce(F.col("_clienttype").isin(*ALLOWED_CODES), F.lit(False)))
    reason = (F.when(is_blank(line) | (F.size(fields) < 3), F.lit("format"))
              .when(ts_ms.isNull() | (local_day(ts_ms, offset_hours) != day_lit), F.lit("day"))
              .when(~request.startswith(BEACON_PATH_PREFIX) | is_blank(rest), F.lit("request"))
              .when(bad_uuid, F.lit("uuid"))
              .when(bad_app, F.lit("app")))
    carry = [c for c in lines.columns if c != line_col]
    return staged.select(*carry, line_col, reason.alias("reason")).select(
        *carry, line_col, F.col("reason").isNull().alias("valid"), "reason")


def write_quality_split(gated: DataFrame, good_path: str, quarantine_path: str,
                        line_col: str = "line") -> None:
    """Write the valid lines (text) and the quarantine (lines with reason)."""
    gated.filter("valid").select(line_col).write.mode("overwrite").text(good_path)
    (gated.filter(~F.col("valid")).drop("valid")
     .write.mode("overwrite").partitionBy("reason").parquet(quarantine_path))
