"""Queries over the raw beacon lines: parsing, location and traffic reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksift.functions.ipv4 import ipv4_to_long, is_valid_ipv4
from clicksift.functions.localtime import local_day, month_text
from clicksift.operators import beacons as B
from clicksift.operators import export as X
from clicksift.operators import geo as G
from clicksift.operators import moderation as M
from clicksift.operators import periods as PD
from clicksift.operators import sessions as S
from clicksift.operators import traffic as T
from clicksift.operators.quality import quality_gate
from clicksift.plans.inputs import beacon_lines, city_listing, events, located_events, parsed_events
from clicksift.session import scratch_path
from clicksift.sinks.text import write_tab_text
from clicksift.sources.tables import read_table


# Parameters read by the session and moderation reports (the parser then
# scans only these keys instead of building the whole parameter map).
SESSION_KEYS = ["sessionId"]
CONTENT_SESSION_KEYS = ["sessionId", "en", "contId"]
MODERATION_KEYS = ["en", "bc_person", "bc_status", "c_id"]


def region_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per country, province and local day, from raw lines."""
    return T.region_daily_counts(located_events(spark, data_dir, keys=["en"]))


def region_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visitors per country, province and local day."""
    return T.region_daily_users(located_events(spark, data_dir, keys=["en", "uuid"]))


def parse_beacons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line as an event row (lenient rules), repeats kept."""
    return parsed_events(spark, data_dir)


def parse_beacons_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line as an event row under the strict rules."""
    return B.parse_beacons_strict(beacon_lines(spark, data_dir))


def parse_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of rejected lines and skipped parameter pieces by reason."""
    return B.reject_reason_counts(beacon_lines(spark, data_dir))


def line_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per number of '^A'-separated fields."""
    return B.line_field_profile(read_table(spark, data_dir, "beacon_lines"))


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with exact repeats removed."""
    return read_table(spark, data_dir, "beacon_lines").select("file_name", "line").distinct()


def normalize_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct envelope IP texts with validity and numeric value."""
    ips = (parsed_events(spark, data_dir, keys=[])
           .filter(F.col("parse_error").isNull() | (F.col("parse_error") != "format"))
           .select("ip").filter(F.col("ip").isNotNull()).distinct())
    return ips.select("ip", is_valid_ipv4(F.col("ip")).alias("valid"),
                      ipv4_to_long(F.col("ip")).alias("ip_num"))


def geo_enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good events with country, province and city of the envelope IP."""
    return located_events(spark, data_dir, keys=[]).select(
        "file_name", "ip", "ts_ms", "country", "province", "city")


def resolve_client_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per country and province of the client's own IP (envelope IP as fallback)."""
    ev = B.resolve_client_ip(events(spark, data_dir, keys=["clientIp"]))
    located = G.geo_enrich(ev, None, ip_col="client_ip", prepared=city_listing(spark, data_dir))
    return located.groupBy("country", "province").agg(F.count(F.lit(1)).alias("events"))


def district_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid distinct envelope IPs located in district ranges with gaps."""
    ips = normalize_ips(spark, data_dir).filter("valid").select("ip", "ip_num")
    ranges = read_table(spark, data_dir, "ip_district_ranges")
    return G.range_lookup(ips, ranges, "ip_num", ["location"]).select("ip", "ip_num", "location")


def beacon_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw line checked against the quality rules for 2024-01-15 (UTC+8)."""
    return quality_gate(beacon_lines(spark, data_dir), day="2024-01-15")


def expand_url_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with the query parameters of their url merged in (nested keys win)."""
    return B.expand_url_params(events(spark, data_dir)).select("file_name", "ts_ms", "params")


def content_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views, distinct IPs and distinct visitors per 14-part content key."""
    return T.content_traffic(events(spark, data_dir))  # for so many keys the whole map is faster


def content_traffic_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The content traffic report as the lines of its text part files."""
    path = scratch_path(spark, "content-traffic")
    write_tab_text(content_traffic_report(spark, data_dir), path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def content_url_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per 14-part content key and page URL."""
    return T.content_url_views(events(spark, data_dir))


def visitor_first_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """When, in which app and through which channel every visitor arrived."""
    return T.first_events(events(spark, data_dir, keys=["uuid", "en", "appId", "clientChannel"]))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors who come back each number of days after they were first seen."""
    return T.visitor_retention(events(spark, data_dir, keys=["uuid"]))


def registration_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors per channel who start the app, view a page and register."""
    return T.registration_funnel(events(spark, data_dir, keys=["uuid", "en", "clientChannel"]))


def daily_pv_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and distinct visitors per local day and app."""
    return T.daily_pv_uv(events(spark, data_dir, keys=["en", "appId", "uuid"]))


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct visitors per local day and hour."""
    return T.hourly_traffic(events(spark, data_dir, keys=["uuid"]))


def top_contents_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most viewed contents of each local day."""
    return T.top_contents_daily(events(spark, data_dir, keys=["en", "contId"]))


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct visitor device ids."""
    return T.unique_visitors(events(spark, data_dir, keys=["uuid"]))


def approx_daily_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct visitors per local day (HyperLogLog++)."""
    return T.approx_daily_uv(events(spark, data_dir, keys=["uuid"]))


def approx_content_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct visitors per content id (HyperLogLog++)."""
    return T.approx_content_uv(events(spark, data_dir, keys=["contId", "uuid"]))


def late_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: events, events that arrived on a later day, largest delay."""
    return T.late_event_counts(events(spark, data_dir, keys=[]))


def event_width_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per event type and number of fields."""
    return T.event_width_profile(events(spark, data_dir))


def source_menu_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the source content id equals the menu id, overall and for menu 8212."""
    return T.source_menu_check(events(spark, data_dir, keys=["srcContId", "menuId"]))


def label_event_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per alias with the kind id and name of that alias."""
    return T.label_event_kinds(events(spark, data_dir, keys=["en"]), read_table(spark, data_dir, "event_kinds"))


# ---------------------------------------------------------------- sessions

def session_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, start and length of every session."""
    return S.session_lengths(events(spark, data_dir, keys=SESSION_KEYS))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session count, total length in seconds and sessions under one second."""
    return S.session_summary(S.session_lengths(events(spark, data_dir, keys=SESSION_KEYS)))


def session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per length level A-G (the summary is :func:`session_summary`)."""
    return S.session_levels(S.session_lengths(events(spark, data_dir, keys=SESSION_KEYS)))


def session_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per local hour: session pieces, their summed length and the short ones."""
    return S.session_hourly(events(spark, data_dir, keys=SESSION_KEYS))


def session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of session length."""
    return S.session_length_quantiles(S.session_lengths(events(spark, data_dir, keys=SESSION_KEYS)))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of steps from one content to the next within sessions."""
    return S.page_transitions(events(spark, data_dir, keys=CONTENT_SESSION_KEYS))


def content_step_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every step from one content to the next within a session, one row each."""
    return S.content_steps(events(spark, data_dir, keys=CONTENT_SESSION_KEYS))


def session_gap_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of each device, cut where it was inactive for over 30 minutes."""
    return S.split_by_gap(events(spark, data_dir, keys=["uuid"]))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most sessions open at once on each local day, and when."""
    return S.peak_sessions(S.session_lengths(events(spark, data_dir, keys=SESSION_KEYS)))


def related_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every content, the ten others that share most sessions with it."""
    return S.related_contents(events(spark, data_dir, keys=CONTENT_SESSION_KEYS))


def session_landing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per landing content."""
    return S.session_landing_pages(events(spark, data_dir, keys=CONTENT_SESSION_KEYS))


# -------------------------------------------------------------- moderation

def auditor_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct items each moderator reviewed per local day."""
    return M.auditor_daily_counts(events(spark, data_dir, keys=M.REQUIRED_FIELDS + ["is_bc_review"]))


def filter_moderation_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moderation events carrying the fields the moderation reports need."""
    return M.moderation_events(events(spark, data_dir, keys=MODERATION_KEYS))


def moderation_item_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest moderation decision of every item."""
    return M.item_status(events(spark, data_dir, keys=MODERATION_KEYS))


# ------------------------------------------------------------ visitor sets

def _visitor_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor, event type and local month of the events of January and
    February 2024, in one scan."""
    month = month_text(local_day(F.col("ts_ms")))
    return (events(spark, data_dir, keys=["uuid", "en"])
            .select(B.param("uuid").alias("uuid"), B.param("en").alias("en"), month.alias("month"))
            .filter(F.col("month").isin("2024-01", "2024-02")))


def union_all_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor ids of January and February events stacked, repeats kept."""
    return _visitor_months(spark, data_dir).filter(F.col("uuid").isNotNull()).select("uuid", "month")


def returning_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors seen in both January and February."""
    seen = (_visitor_months(spark, data_dir).filter(F.col("uuid").isNotNull()).groupBy("uuid")
            .agg(F.min("month").alias("first"), F.max("month").alias("last")))
    return seen.filter(F.col("first") != F.col("last")).select("uuid")


def new_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """February page views by visitors not seen in January (NULL matches NULL),
    one row per view.  Views are counted per visitor and written out again at
    the end, so a busy visitor ships one row per task."""
    february = F.col("month") == "2024-02"
    seen = _visitor_months(spark, data_dir).groupBy("uuid").agg(
        F.count_if(february & (F.col("en") == "e_pv")).alias("views"), F.count_if(~february).alias("january"))
    return (seen.filter((F.col("january") == 0) & (F.col("views") > 0))
            .select("uuid", F.explode(F.sequence(F.lit(1), F.col("views")))).select("uuid"))


# ----------------------------------------------------------------- periods

def event_time_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct event time as local date, compact date and full text."""
    return PD.time_formats(events(spark, data_dir, keys=[]))


def parse_exp_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape check and local-midnight epoch ms of each distinct expiry date."""
    values = (events(spark, data_dir, keys=["expDate"]).select(B.param("expDate").alias("exp_date"))
              .filter(F.col("exp_date").isNotNull()).distinct())
    return PD.parse_dates(values, "exp_date")


def event_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, quarter, month, Sunday-based week and day of every local day with events."""
    return PD.calendar_attributes(PD.event_days(events(spark, data_dir, keys=[])))


def week_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sunday-to-Saturday bounds of the previous, current and next week of each event day."""
    return PD.week_bounds(PD.event_days(events(spark, data_dir, keys=[])))


def month_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First day of the previous, current and next month of each event day."""
    return PD.month_bounds(PD.event_days(events(spark, data_dir, keys=[])))


def events_relative_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of the day before 2024-03-01 (UTC+8)."""
    return PD.select_relative_day(events(spark, data_dir, keys=["en"]), "2024-03-01", -1).select(
        "file_name", "ts_ms", B.param("en").alias("en"))


def daily_activity_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per day from 2023-12-20 to 2024-03-10, 0 on days without events."""
    return PD.daily_counts_on_spine(events(spark, data_dir, keys=[]),
                                    PD.date_spine(spark, "2024-03-10", "2023-12-20"))


# ----------------------------------------------------------------- exports

def events_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's parameters as one compact JSON object."""
    return X.events_to_json(events(spark, data_dir))


def events_to_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's parameters as '(k,v),(k,v)' text."""
    return X.events_to_pairs(events(spark, data_dir))


def routed_event_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with their route (local day, event type); unroutable ones dropped."""
    return X.routable_events(events(spark, data_dir, keys=["en"]))


def wide_event_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located events as fixed 16-field wide rows keyed by day, device and event."""
    return X.wide_events(located_events(spark, data_dir))


def monthly_users_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (arrival month, user id) pairs, read in one scan."""
    uid = B.param("userId")
    return (events(spark, data_dir, keys=["userId"]).filter(uid.isNotNull() & (uid != ""))
            .select(F.substr("file_name", F.lit(1), F.lit(6)).alias("month"), uid.alias("user_id"))
            .distinct())
