"""Traffic reports over parsed (and located) events.

All reports aggregate with partial (map-side) aggregation, so a hot key
such as one carrier gateway or one live channel only ever ships one
partial row per task.  Distinct counts are planned by Spark as a
two-level aggregation keyed first by (group, member), which spreads a hot
group over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksift.functions.localtime import DEFAULT_OFFSET_HOURS, local_day, local_hour
from clicksift.operators.beacons import has_param, param

# The 14-part content key of the content traffic report, in report order.
CONTENT_KEY = ["appId", "clientType", "clientChannel", "clientVersion", "day", "menuId",
               "menuName", "areaId", "areaName", "contId", "contName", "srcContId",
               "srcContType", "srcContName"]
# Keys an event must carry to count as a content view.
CONTENT_REQUIRED = ["contId", "contName", "srcContType", "srcContId", "picMaker"]
CONTENT_EVENTS = ["e_pv", "live"]


def region_daily_counts(located: DataFrame, offset_hours: float = DEFAULT_OFFSET_HOURS,
                        require_key: str | None = "en") -> DataFrame:
    """Events per (country, province, local day); an event needs the key
    ``require_key`` (any value).  Events are counted, not users."""
    ev = located if require_key is None else located.filter(has_param(require_key))
    return (ev.groupBy("country", "province", local_day(F.col("ts_ms"), offset_hours).alias("day"))
            .agg(F.count(F.lit(1)).alias("events")))


def region_daily_users(located: DataFrame, offset_hours: float = DEFAULT_OFFSET_HOURS,
                       require_key: str | None = "en", user_key: str = "uuid") -> DataFrame:
    """Distinct visitors per (country, province, local day)."""
    ev = located if require_key is None else located.filter(has_param(require_key))
    ev = ev.select("country", "province", local_day(F.col("ts_ms"), offset_hours).alias("day"),
                   param(user_key).alias("_u")).filter(F.col("_u").isNotNull())
    return ev.groupBy("country", "province", "day").agg(F.count_distinct("_u").alias("users"))


def _content_views(events: DataFrame, required: list[str], offset_hours: float, missing: str,
                   **more: Column) -> DataFrame:
    """Events that carry every key in ``required`` (a NULL value is fine) with
    their content key, where an absent or NULL part becomes ``missing``."""
    for k in required:
        events = events.filter(has_param(k))
    dims = [
        local_day(F.col("ts_ms"), offset_hours).alias("day") if k == "day"
        else F.coalesce(param(k), F.lit(missing)).alias(k)
        for k in CONTENT_KEY
    ]
    return events.select(*dims, *[c.alias(name) for name, c in more.items()])


def content_traffic(events: DataFrame, required: list[str] = CONTENT_REQUIRED,
                    offset_hours: float = DEFAULT_OFFSET_HOURS, missing: str = " ") -> DataFrame:
    """Page views, distinct envelope IPs and distinct visitors per content key."""
    views = _content_views(events, required, offset_hours, missing, _ip=F.col("ip"), _u=param("uuid"))
    return views.groupBy(*CONTENT_KEY).agg(
        F.count(F.lit(1)).alias("pv"),
        F.count_distinct("_ip").alias("ips"),
        F.count_distinct("_u").alias("uv"),
    )


def content_url_views(events: DataFrame, required: list[str] = CONTENT_REQUIRED,
                      offset_hours: float = DEFAULT_OFFSET_HOURS, missing: str = " ") -> DataFrame:
    """Page views per content key and page URL."""
    url = F.coalesce(param("url"), F.lit(missing))
    return (_content_views(events, required, offset_hours, missing, url=url).groupBy(*CONTENT_KEY, "url")
            .agg(F.count(F.lit(1)).alias("views")))


def first_events(events: DataFrame) -> DataFrame:
    """The first event of every visitor; of several at the same time, the one
    with the smallest type, app and channel, absent ones last."""
    fields = {"en": param("en"), "app_id": param("appId"), "channel": param("clientChannel")}
    # A minimum of structs takes nulls first, so each field follows a flag.
    order = [x for name, c in fields.items() for x in (c.isNull().alias(f"no_{name}"), c.alias(name))]
    return (events.where(param("uuid").isNotNull()).groupBy(param("uuid").alias("uuid"))
            .agg(F.min(F.struct("ts_ms", *order)).alias("first"))
            .select("uuid", "first.ts_ms", *[f"first.{name}" for name in fields]))


def visitor_retention(events: DataFrame, offset_hours: float = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Of the visitors first seen on a day, how many come back each number of
    days later, and their share of all first seen that day."""
    days = (events.where(param("uuid").isNotNull())
            .select(param("uuid").alias("uuid"), local_day(F.col("ts_ms"), offset_hours).alias("day")).distinct())
    cohorts = days.groupBy("uuid").agg(F.min("day").alias("cohort_day"))
    counts = (days.join(cohorts, "uuid").groupBy("cohort_day", F.datediff("day", "cohort_day").alias("days_after"))
              .agg(F.count(F.lit(1)).alias("visitors")))
    # Everyone is there on the first day of their cohort.
    whole = F.max("visitors").over(Window.partitionBy("cohort_day"))
    return counts.withColumn("share", F.col("visitors") / whole)


def registration_funnel(events: DataFrame) -> DataFrame:
    """Per client channel, how many visitors start the app, then view a page
    and then register.  A visitor belongs to the channel of their first start."""
    rows = events.where(param("uuid").isNotNull()).select(
        param("uuid").alias("uuid"), "ts_ms", param("clientChannel").alias("channel"),
        F.when(param("en").isin("e_la", "e_st"), "start").when(param("en").isin("e_pv", "e_pvi"), "view")
        .when(param("en") == "e_re", "registration").alias("step")).where("step IS NOT NULL")
    start = F.when(F.col("step") == "start", F.struct("ts_ms", F.col("channel").isNull().alias("none"), "channel"))
    # Both steps use one shuffle by visitor.
    later = (rows.withColumn("s", F.min(start).over(Window.partitionBy("uuid"))).where("s IS NOT NULL").groupBy("uuid")
             .agg(F.first("s").alias("s"),
                  F.min(F.when((F.col("step") == "view") & (F.col("ts_ms") >= F.col("s.ts_ms")), F.col("ts_ms")))
                  .alias("viewed"),
                  F.max(F.when(F.col("step") == "registration", F.col("ts_ms"))).alias("registered")))
    return later.groupBy(F.col("s.channel").alias("channel")).agg(
        F.count(F.lit(1)).alias("started"), F.count("viewed").alias("viewed"),
        F.count_if(F.col("registered") >= F.col("viewed")).alias("registered"))


def daily_pv_uv(events: DataFrame, offset_hours: float = DEFAULT_OFFSET_HOURS,
                event_type: str = "e_pv") -> DataFrame:
    """Page views and unique visitors per (local day, app)."""
    ev = events.filter(param("en") == event_type).select(
        local_day(F.col("ts_ms"), offset_hours).alias("day"), param("appId").alias("app_id"),
        param("uuid").alias("_u"))
    return ev.groupBy("day", "app_id").agg(F.count(F.lit(1)).alias("pv"),
                                           F.count_distinct("_u").alias("uv"))


def hourly_traffic(events: DataFrame, offset_hours: float = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Events and distinct visitors per local (day, hour)."""
    ev = events.select(local_day(F.col("ts_ms"), offset_hours).alias("day"),
                       local_hour(F.col("ts_ms"), offset_hours).alias("hour"),
                       param("uuid").alias("_u"))
    return ev.groupBy("day", "hour").agg(F.count(F.lit(1)).alias("events"),
                                         F.count_distinct("_u").alias("visitors"))


def top_contents_daily(events: DataFrame, k: int = 10,
                       offset_hours: float = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """The ``k`` most viewed contents per local day (ties by content id).

    Counting first shrinks the data to one row per (day, content); the
    rank filter then runs as a per-day top-k (``WindowGroupLimit``).
    """
    views = (events.filter(param("en").isin(*CONTENT_EVENTS) & param("contId").isNotNull())
             .groupBy(local_day(F.col("ts_ms"), offset_hours).alias("day"),
                      param("contId").alias("cont_id"))
             .agg(F.count(F.lit(1)).alias("views")))
    w = Window.partitionBy("day").orderBy(F.desc("views"), F.asc("cont_id"))
    return (views.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("day", F.col("rank").cast("int"), "cont_id", "views"))


def unique_visitors(events: DataFrame, user_key: str = "uuid") -> DataFrame:
    """Distinct non-NULL visitor ids."""
    return events.select(param(user_key).alias("uuid")).filter(F.col("uuid").isNotNull()).distinct()


def approx_daily_uv(events: DataFrame, rsd: float = 0.02,
                    offset_hours: float = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors per local day."""
    ev = events.select(local_day(F.col("ts_ms"), offset_hours).alias("day"),
                       param("uuid").alias("_u")).filter(F.col("_u").isNotNull())
    return ev.groupBy("day").agg(F.approx_count_distinct("_u", rsd).alias("uv_approx"))


def approx_content_uv(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors per content id."""
    ev = events.select(param("contId").alias("cont_id"), param("uuid").alias("_u")).filter(
        F.col("cont_id").isNotNull() & F.col("_u").isNotNull())
    return ev.groupBy("cont_id").agg(F.approx_count_distinct("_u", rsd).alias("uv_approx"))


def late_event_counts(events: DataFrame, offset_hours: float = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Per event day: events, events that arrived in a file of a later
    local day (the file name starts with the arrival day), and the largest
    delay in days (at least 0)."""
    ev = events.select(local_day(F.col("ts_ms"), offset_hours).alias("day"),
                       F.try_to_date(F.substr("file_name", F.lit(1), F.lit(8)), "yyyyMMdd").alias("_arr"))
    lag_days = F.datediff("_arr", "day")
    return ev.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(lag_days > 0).alias("late"),
        F.greatest(F.coalesce(F.max(lag_days), F.lit(0)), F.lit(0)).cast("int").alias("max_days_late"),
    )


def event_width_profile(events: DataFrame, envelope_fields: int = 5) -> DataFrame:
    """Events per (event type, number of fields), where the field count is
    the number of parameters plus the envelope and location fields."""
    return (events.select(param("en").alias("en"),
                          (F.size("params") + envelope_fields).cast("int").alias("width"))
            .groupBy("en", "width").agg(F.count(F.lit(1)).alias("events")))


def source_menu_check(events: DataFrame, menu_id: str = "8212") -> DataFrame:
    """How often the source content id equals the menu id: over all events
    with both keys, and over those of one menu."""
    ev = events.select(param("srcContId").alias("s"), param("menuId").alias("m")).filter(
        F.col("s").isNotNull() & F.col("m").isNotNull())
    same = F.col("s") == F.col("m")
    in_menu = F.col("m") == menu_id
    totals = ev.agg(F.count_if(same).alias("a_same"), F.count_if(~same).alias("a_diff"),
                    F.count_if(in_menu & same).alias("m_same"),
                    F.count_if(in_menu & ~same).alias("m_diff"))
    return totals.select(F.explode(F.array(
        F.struct(F.lit("all").alias("scope"), F.col("a_same").alias("same"),
                 F.col("a_diff").alias("different")),
        F.struct(F.lit(menu_id).alias("scope"), F.col("m_same").alias("same"),
                 F.col("m_diff").alias("different")),
    )).alias("r")).select("r.*")


def label_event_kinds(events: DataFrame, kinds: DataFrame) -> DataFrame:
    """Events per alias with the kind id and name of that alias (NULL when
    the alias is unknown).  Counting happens before the lookup, so the join
    sees one row per alias."""
    counts = events.groupBy(param("en").alias("en")).agg(F.count(F.lit(1)).alias("events"))
    dim = kinds.select(F.col("alias").alias("_alias"), "kind_id", "kind_name")
    return (counts.join(dim, counts["en"] == dim["_alias"], "left")
            .select("en", "kind_id", "kind_name", "events"))
