"""Beacon log lines to event rows.

A beacon line is ``<ip>^A<epoch seconds>.<millis>^A<path>?<query>``.  The
parsers here turn a table of lines into one event row per line:

    ip string, ts_ms long, ts timestamp, path string,
    params map<string,string>, parse_error string

``parse_error`` is NULL for a good line, ``'format'`` when the envelope is
unusable (then every parsed column is NULL) and ``'time'`` when only the
time is bad.  Any other input column (such as ``file_name``) is carried
through unchanged, so jobs can keep provenance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksift.functions import params as P
from clicksift.functions.localtime import epoch_seconds_text_to_ms, local_day, ms_to_timestamp
from clicksift.functions.text import (
    BEACON_SEPARATOR_REGEX,
    empty_to_null,
    field,
    is_blank,
    split_all,
    split_dropping_trailing,
    strip_ws,
)

EVENT_COLUMNS = ["ip", "ts_ms", "ts", "path", "params", "parse_error"]


def empty_params() -> Column:
    return F.create_map().cast("map<string,string>")


def _split_request(request: Column) -> tuple[Column, Column]:
    """(path, query) of a request; query is NULL when there is no '?'."""
    q = F.instr(request, "?")
    path = F.when(q > 0, F.substr(request, F.lit(1), q - 1)).otherwise(request)
    query = F.when(q > 0, F.substr(request, q + 1))
    return path, query


def _carry(lines: DataFrame, line_col: str, keep_line: bool) -> list[str]:
    return [c for c in lines.columns if c != line_col or keep_line]


def parse_beacons(lines: DataFrame, line_col: str = "line", keep_line: bool = False,
                  keys: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Lenient parser.

    Fields are split on the literal ``^A`` (extra fields ignored).  A blank
    line or one with fewer than three fields is a ``'format'`` error.  The
    IP is the trimmed first field (empty becomes NULL).  The time must be
    digits with an optional fraction; otherwise ``'time'``.  Parameters
    follow :func:`clicksift.functions.params.parse_query_lenient`.

    With ``keys`` the parameter map holds only those keys (same entries as
    the full map for them), found by plain string search: reports that use
    a handful of parameters skip parsing and decoding the rest.
    """
    carry = _carry(lines, line_col, keep_line)
    staged = lines.select(*carry, split_all(F.col(line_col), BEACON_SEPARATOR_REGEX).alias("_f"),
                          is_blank(F.col(line_col)).alias("_blank"))
    bad = F.col("_blank") | (F.size("_f") < 3)
    ts_ms = epoch_seconds_text_to_ms(strip_ws(field(F.col("_f"), 2)))
    path, query = _split_request(field(F.col("_f"), 3))
    staged = staged.select(
        *carry, bad.alias("_bad"),
        empty_to_null(strip_ws(field(F.col("_f"), 1))).alias("ip"),
        ts_ms.alias("ts_ms"), path.alias("path"), query.alias("_query"))
    if keys is None:
        staged = P.with_lenient_params(staged, F.col("_query"), "params")
    else:
        staged = staged.withColumn("params", F.when(F.col("_query").isNotNull(),
                                                    P.selected_params(F.col("_query"), list(keys))))
    staged = staged.withColumn("params", F.coalesce(F.col("params"), empty_params())).drop("_query")
    return _finish(staged, carry)


def parse_beacons_strict(lines: DataFrame, line_col: str = "line", keep_line: bool = False) -> DataFrame:
    """Strict parser.

    A line needs exactly three fields once trailing empty fields are
    dropped.  Pieces without '=', with an empty key, with a stray '%' or
    with a blank decoded value are dropped; the text 'null' is kept as it
    is.  A parameter named ``ip`` overrides the envelope IP.
    """
    carry = _carry(lines, line_col, keep_line)
    staged = lines.select(*carry, split_dropping_trailing(F.col(line_col), BEACON_SEPARATOR_REGEX).alias("_f"))
    bad = F.size("_f") != 3
    ts_ms = epoch_seconds_text_to_ms(strip_ws(field(F.col("_f"), 2)))
    path, query = _split_request(field(F.col("_f"), 3))
    staged = staged.select(
        *carry, bad.alias("_bad"),
        empty_to_null(strip_ws(field(F.col("_f"), 1))).alias("_envelope_ip"),
        ts_ms.alias("ts_ms"), path.alias("path"), query.alias("_query"))
    staged = P.with_strict_params(staged, F.col("_query"), "params")
    staged = staged.withColumn("params", F.coalesce(F.col("params"), empty_params())).drop("_query")
    staged = staged.withColumn(
        "ip", F.coalesce(F.element_at("params", F.lit("ip")), F.col("_envelope_ip"))).drop("_envelope_ip")
    return _finish(staged, carry)


def _finish(staged: DataFrame, carry: list[str]) -> DataFrame:
    """Null out the columns of unusable lines and name the error.

    The parsed columns pass through a one-row ``inline`` generator.  Spark
    pushes filters through projections by copying the projected
    expressions into the filter; without this step a later filter such as
    ``parse_error IS NULL`` would run the whole parse a second time.  A
    filter on generated columns stays above the generator, so each line
    is parsed once.
    """
    bad = F.col("_bad")

    def keep(c: Column) -> Column:
        return F.when(~bad, c)

    parsed = F.struct(
        keep(F.col("ip")).alias("ip"),
        keep(F.col("ts_ms")).alias("ts_ms"),
        keep(F.col("path")).alias("path"),
        keep(F.col("params")).alias("params"),
        F.when(bad, F.lit("format")).when(F.col("ts_ms").isNull(), F.lit("time")).alias("parse_error"),
    )
    once = staged.select(*carry, F.inline(F.array(parsed)))
    return once.select(*carry, "ip", "ts_ms", ms_to_timestamp(F.col("ts_ms")).alias("ts"),
                       "path", "params", "parse_error")


def good_events(events: DataFrame) -> DataFrame:
    """Rows without a parse error."""
    return events.filter(F.col("parse_error").isNull())


def param(name: str, params_col: str = "params") -> Column:
    """A parameter value; NULL when absent or when it held 'null'."""
    return F.element_at(F.col(params_col), F.lit(name))


def has_param(name: str, params_col: str = "params") -> Column:
    """True when the key is present, whatever its value (also NULL)."""
    return F.map_contains_key(F.col(params_col), F.lit(name))


def with_local_day(events: DataFrame, name: str = "day", offset_hours: float = 8) -> DataFrame:
    return events.withColumn(name, local_day(F.col("ts_ms"), offset_hours))


def reject_reason_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Count lines the lenient parser rejects ('format', 'time') and query
    pieces it skips ('no_equals', 'empty_key'), one row per reason with a
    positive count."""
    fields = split_all(F.col(line_col), BEACON_SEPARATOR_REGEX)
    bad = is_blank(F.col(line_col)) | (F.size(fields) < 3)
    ts_ms = epoch_seconds_text_to_ms(strip_ws(F.get(fields, 1)))
    _, query = _split_request(F.get(fields, 2))
    no_eq, empty_key = P.skipped_piece_counts(query)
    per_line = lines.select(
        F.when(bad, 1).otherwise(0).alias("format"),
        F.when(~bad & ts_ms.isNull(), 1).otherwise(0).alias("time"),
        F.when(~bad & query.isNotNull(), no_eq).otherwise(0).alias("no_equals"),
        F.when(~bad & query.isNotNull(), empty_key).otherwise(0).alias("empty_key"),
    )
    totals = per_line.agg(*[F.sum(c).cast("long").alias(c) for c in
                            ["format", "time", "no_equals", "empty_key"]])
    stacked = totals.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("reason"), F.col(c).alias("count"))
        for c in ["format", "time", "no_equals", "empty_key"]])).alias("r")).select("r.*")
    return stacked.filter(F.col("count") > 0)


def rejected_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The lines that fail to parse, each with its reason, for inspection."""
    return (parse_beacons(lines, line_col=line_col, keep_line=True)
            .filter(F.col("parse_error").isNotNull())
            .select(*[c for c in lines.columns], "parse_error"))


def line_field_profile(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Number of lines per count of '^A'-separated fields, trailing empty
    fields not counted (an empty line has none)."""
    fields = split_dropping_trailing(F.col(line_col), BEACON_SEPARATOR_REGEX)
    return (lines.select(F.size(fields).cast("int").alias("fields"))
            .groupBy("fields").agg(F.count(F.lit(1)).alias("lines")))


def expand_url_params(events: DataFrame, url_key: str = "url") -> DataFrame:
    """Merge the parameters of the query string nested in the ``url``
    parameter into ``params``; on a shared key the nested value wins."""
    url = param(url_key)
    q = F.instr(url, "?")
    staged = P.with_lenient_params(
        events.withColumn("_nested_query", F.when(url.isNotNull() & (q > 0), F.substr(url, q + 1))),
        F.col("_nested_query"), "_nested")
    return staged.withColumn(
        "params", F.when(F.col("_nested").isNull(), F.col("params")).otherwise(
            P.merge_maps_right_wins(F.col("params"), F.col("_nested")))).drop("_nested", "_nested_query")


def resolve_client_ip(events: DataFrame, client_key: str = "clientIp", out: str = "client_ip") -> DataFrame:
    """The client's own address when given and not blank, else the envelope IP."""
    client = strip_ws(param(client_key))
    return events.withColumn(out, F.coalesce(empty_to_null(client), F.col("ip")))


def filter_events(events: DataFrame, has_keys: list[str] | tuple[str, ...] = (),
                  equals: dict[str, str] | None = None) -> DataFrame:
    """Events carrying every key of ``has_keys`` (any value) whose
    parameters equal the given values exactly."""
    cond = F.lit(True)
    for k in has_keys:
        cond = cond & has_param(k)
    for k, v in (equals or {}).items():
        cond = cond & F.coalesce(param(k) == v, F.lit(False))
    return events.filter(cond)


def widen_events(events: DataFrame, columns: dict[str, str], default: str | None = None,
                 keep_params: bool = True) -> DataFrame:
    """Promote parameters to top-level columns (output name -> key), with
    ``default`` for absent or NULL values.  Stored this way, reports read
    only the columns they use, which a map column does not allow."""
    cols = {name: (F.coalesce(param(key), F.lit(default)) if default is not None else param(key))
            for name, key in columns.items()}
    out = events.withColumns(cols)
    return out if keep_params else out.drop("params")


def label_events(events: DataFrame, kinds: DataFrame, alias_key: str = "en") -> DataFrame:
    """Add ``kind_id`` and ``kind_name`` of each event's alias (NULL when
    unknown) by a broadcast join to the small kind dimension."""
    from clicksift.operators.geo import bounded_broadcast
    dim = kinds.select(F.col("alias").alias("_alias"), "kind_id", "kind_name")
    ev = events.withColumn("_alias_of_event", param(alias_key))
    return (ev.join(bounded_broadcast(dim, 100_000), ev["_alias_of_event"] == dim["_alias"], "left")
            .drop("_alias", "_alias_of_event"))


def profile_fields(lines: DataFrame, sep: str, index: int, line_col: str = "line") -> DataFrame:
    """Per line: the number of fields split on the literal ``sep`` (trailing
    empty fields dropped) and the 1-based ``index``-th field (NULL when
    absent)."""
    import re as _re
    fields = split_dropping_trailing(F.col(line_col), _re.escape(sep))
    return lines.select(F.col(line_col), F.size(fields).alias("fields"),
                        F.get(fields, index - 1).alias("field"))
