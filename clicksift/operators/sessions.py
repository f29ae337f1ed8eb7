"""Client sessions: one session is one ``sessionId`` value.

The client supplies the id; there is no inactivity gap.  A session's length
is the time between its first and last event.  Every report shuffles only
one partial row per (task, session), never whole events.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicksift.functions.localtime import (DEFAULT_OFFSET_HOURS, MS_PER_DAY, MS_PER_HOUR, local_day, local_hour,
                                           offset_ms)
from clicksift.operators.beacons import param
from clicksift.operators.relational import adjacent_pairs
from clicksift.sinks.scratch import ScratchTable

# Level bounds in milliseconds: a session shorter than the bound of a level
# (and not shorter than the previous bound) falls in it; longer ones are G.
LEVEL_BOUNDS = [("A", 5_000), ("B", 11_000), ("C", 31_000), ("D", 60_000),
                ("E", 180_000), ("F", 360_000)]
LAST_LEVEL = "G"
INVALID_BELOW_MS = 1_000
CONTENT_EVENTS = ["e_pv", "live"]
# Contents of one session that are paired within one task.
BLOCK_CONTENTS = 1000


def session_events(events: DataFrame, key: str = "sessionId") -> DataFrame:
    """Events with a non-empty session id in column ``session_id``."""
    sid = param(key)
    return events.withColumn("session_id", sid).filter(sid.isNotNull() & (sid != ""))


def session_lengths(events: DataFrame, key: str = "sessionId") -> DataFrame:
    """One row per session: events, start_ms and length_ms (0 for one event)."""
    return (session_events(events, key).groupBy("session_id")
            .agg(F.count(F.lit(1)).alias("events"), F.min("ts_ms").alias("start_ms"),
                 (F.max("ts_ms") - F.min("ts_ms")).alias("length_ms")))


def session_summary(lengths: DataFrame) -> DataFrame:
    """Session count, total length in seconds and sessions under one second."""
    return lengths.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("length_ms") / F.lit(1000.0), F.lit(0.0)).alias("total_seconds"),
        F.count_if(F.col("length_ms") < INVALID_BELOW_MS).alias("invalid"))


def length_level(length_ms) -> F.Column:
    expr = None
    for name, bound in LEVEL_BOUNDS:
        expr = (F.when(length_ms < bound, F.lit(name)) if expr is None
                else expr.when(length_ms < bound, F.lit(name)))
    return expr.otherwise(F.lit(LAST_LEVEL))


def session_levels(lengths: DataFrame) -> DataFrame:
    """Sessions per length level; levels without sessions are absent."""
    return (lengths.groupBy(length_level(F.col("length_ms")).alias("level"))
            .agg(F.count(F.lit(1)).alias("sessions")))


def session_hourly(events: DataFrame, key: str = "sessionId",
                   offset_hours: float = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Per local hour: session pieces, their summed length and short pieces.

    A session is measured separately in each hour where it has events.
    """
    pieces = (session_events(events, key)
              .groupBy("session_id", local_day(F.col("ts_ms"), offset_hours).alias("day"),
                       local_hour(F.col("ts_ms"), offset_hours).alias("hour"))
              .agg((F.max("ts_ms") - F.min("ts_ms")).alias("len")))
    return pieces.groupBy("day", "hour").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("len").alias("length_ms"),
        F.count_if(F.col("len") < INVALID_BELOW_MS).alias("invalid"))


def session_length_quantiles(lengths: DataFrame, qs=(0.5, 0.9, 0.99),
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of session length (rank error about n/accuracy)."""
    agg = lengths.agg(F.percentile_approx("length_ms", list(qs), accuracy).alias("v"))
    return agg.select(F.posexplode("v").alias("i", "length_ms")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("length_ms").cast("long"))


def content_session_events(events: DataFrame, key: str = "sessionId") -> DataFrame:
    """Content views (``e_pv``/``live`` with a content id) of sessions."""
    return (session_events(events, key)
            .filter(param("en").isin(*CONTENT_EVENTS) & param("contId").isNotNull())
            .select("session_id", "ts_ms", param("contId").alias("cont_id")))


def content_steps(events: DataFrame, key: str = "sessionId") -> DataFrame:
    """Every step from one content view to the next within a session, views
    ordered by time then content id."""
    hour = F.floor(F.col("ts_ms") / F.lit(MS_PER_HOUR))
    pairs = adjacent_pairs(content_session_events(events, key), "session_id", hour, ["ts_ms", "cont_id"])
    return pairs.select("session_id", "step", F.col("before.cont_id").alias("from_cont"),
                        F.col("before.ts_ms").alias("from_ms"), F.col("after.cont_id").alias("to_cont"),
                        F.col("after.ts_ms").alias("to_ms"))


def page_transitions(events: DataFrame, key: str = "sessionId") -> DataFrame:
    """Counts of (previous content, next content) steps within sessions."""
    return (content_steps(events, key).groupBy("from_cont", "to_cont")
            .agg(F.count(F.lit(1)).alias("transitions")))


def session_landing_pages(events: DataFrame, key: str = "sessionId") -> DataFrame:
    """Sessions per landing content (first view by time, then content id).

    The first view of a session is an aggregate (the minimum of the pair
    time, content id), so a session with many views ships one partial row
    per task.
    """
    first = (content_session_events(events, key).groupBy("session_id")
             .agg(F.min(F.struct("ts_ms", "cont_id")).alias("first")))
    return (first.groupBy(F.col("first.cont_id").alias("cont_id"))
            .agg(F.count(F.lit(1)).alias("sessions")))


def peak_sessions(lengths: DataFrame, offset_hours: float = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Per local day, the most sessions open in one millisecond (``peak``) and
    the first such millisecond (``peak_ms``).

    Openings and closings are summed up per millisecond, then per minute, and
    each minute starts from the total of those before it, so no task holds a
    whole day of changes.
    """
    first, last = F.col("start_ms") + offset_ms(offset_hours), F.col("start_ms") + F.col("length_ms") + offset_ms(
        offset_hours)
    day_of = lambda ms: F.floor(ms / F.lit(MS_PER_DAY)).cast("long")
    # Milliseconds are local and count from the start of the day from here on.
    parts = (lengths.select(first.alias("first"), last.alias("last"),
                            F.explode(F.sequence(day_of(first), day_of(last))).alias("day"))
             .select("day", F.greatest(F.lit(0), F.col("first") - F.col("day") * MS_PER_DAY).alias("opens"),
                     (F.col("last") - F.col("day") * MS_PER_DAY + 1).alias("closes")))
    change = F.explode(F.array(F.struct(F.col("opens").alias("ms"), F.lit(1).alias("n")),
                               F.struct(F.col("closes").alias("ms"), F.lit(-1).alias("n"))))
    changes = (parts.select("day", change.alias("c")).where(F.col("c.ms") < MS_PER_DAY)
               .groupBy("day", F.floor(F.col("c.ms") / 60_000).alias("minute"), F.col("c.ms").alias("ms"))
               .agg(F.sum("c.n").alias("n")))
    within = Window.partitionBy("day", "minute").orderBy("ms").rowsBetween(Window.unboundedPreceding, 0)
    minutes = (changes.withColumn("open", F.sum("n").over(within)).groupBy("day", "minute")
               .agg(F.sum("n").alias("n"), F.max(F.struct("open", (-F.col("ms")).alias("before"))).alias("top")))
    earlier = Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    level = F.col("top.open") + F.coalesce(F.sum("n").over(earlier), F.lit(0))
    return (minutes.select("day", F.struct(level.alias("open"), "top.before").alias("top"))
            .groupBy("day").agg(F.max("top").alias("top"))
            .select(F.date_from_unix_date(F.col("day").cast("int")).alias("day"), F.col("top.open").alias("peak"),
                    (F.col("day") * MS_PER_DAY - offset_ms(offset_hours) - F.col("top.before")).alias("peak_ms")))


def related_contents(events: DataFrame, k: int = 10, key: str = "sessionId") -> DataFrame:
    """For each content, the ``k`` others viewed in most of its sessions; ties
    go to the smaller content id.

    Each pair of contents is counted in one direction only and turned round
    once it is a single row.  The contents of a large session are dealt into
    blocks that meet two at a time, so that its pairs are made by many tasks.
    """
    seen = content_session_events(events, key).select("session_id", "cont_id").distinct()
    blocks = seen.groupBy("session_id").agg(F.ceil(F.count(F.lit(1)) / BLOCK_CONTENTS).cast("int").alias("blocks"))
    dealt = (seen.join(blocks, "session_id").withColumn("block", F.pmod(F.xxhash64("cont_id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("session_id", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
                     "cont_id", "block"))
    partner = dealt.withColumnsRenamed({"cont_id": "related_id", "block": "related_block"})
    # Two contents of one block meet where it is alone, others where their blocks do.
    once = (F.col("block") != F.col("related_block")) | (F.col("first") == F.col("second"))
    pairs = (dealt.join(partner, ["session_id", "first", "second"])
             .where(once & (F.col("cont_id") < F.col("related_id")))
             .groupBy("cont_id", "related_id").agg(F.count(F.lit(1)).alias("sessions")))
    both = F.explode(F.array(F.struct("cont_id", "related_id"),
                             F.struct(F.col("related_id").alias("cont_id"), F.col("cont_id").alias("related_id"))))
    order = Window.partitionBy("cont_id").orderBy(F.desc("sessions"), "related_id")
    return (pairs.select(both.alias("p"), "sessions").select("p.cont_id", "p.related_id", "sessions")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("cont_id", "related_id", "rank", "sessions"))


def split_by_gap(events: DataFrame, gap_ms: int = 1_800_000, device_key: str = "uuid") -> DataFrame:
    """Sessions of clients that send no session id: a device's events belong
    together until none comes for more than ``gap_ms``.

    Events are put together by device and time and cut where they pause within
    each hour first.  What goes through one task for a whole device is then a
    few rows per hour, however busy it is.
    """
    device = param(device_key)
    times = (events.where(device.isNotNull() & (device != ""))
             .groupBy(device.alias("uuid"), F.floor(F.col("ts_ms") / F.lit(MS_PER_HOUR)).alias("hour"), "ts_ms")
             .agg(F.count(F.lit(1)).alias("events"))
             .select("uuid", "hour", F.col("ts_ms").alias("start_ms"), F.col("ts_ms").alias("end_ms"), "events"))
    return (_joined_up(_joined_up(times, ["uuid", "hour"], gap_ms), ["uuid"], gap_ms)
            .select("uuid", "start_ms", "end_ms", (F.col("end_ms") - F.col("start_ms")).alias("length_ms"), "events"))


def _joined_up(stretches: DataFrame, group: list[str], gap_ms: int) -> DataFrame:
    """Stretches of a group put together unless more than ``gap_ms`` lies between them."""
    along = Window.partitionBy(*group).orderBy("start_ms")
    pause = F.col("start_ms") - F.lag("end_ms").over(along) > gap_ms
    return (stretches.withColumn("_pause", F.coalesce(pause, F.lit(False)).cast("int"))
            .withColumn("_piece", F.sum("_pause").over(along)).groupBy(*group, "_piece")
            .agg(F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.sum("events").alias("events"))
            .drop("_piece"))


def frequent_paths(events: DataFrame, least_sessions: int, longest: int = 5, key: str = "sessionId") -> DataFrame:
    """Paths of 2 to ``longest`` contents that at least ``least_sessions``
    sessions follow, other contents in between allowed.

    Views of a session with the same time and content count once.  Paths grow
    by one content at a time.  A session is kept once for each frequent path
    that it follows, with what it views after the path's earliest end, so a
    path only ever meets the sessions that follow it.
    """
    views = ScratchTable(content_session_events(events, key).distinct(), "content-views")
    common = (views.table.groupBy("cont_id").agg(F.count_distinct("session_id").alias("sessions"))
              .where(F.col("sessions") >= least_sessions).select("cont_id"))
    rests = (views.table.join(common, "cont_id").groupBy("session_id")
             .agg(F.sort_array(F.collect_list(F.struct("ts_ms", "cont_id"))).alias("v"))
             .select(F.col("v.cont_id").alias("rest")))
    names = [f"cont_{i + 1}" for i in range(longest)]
    followed, found = views, []
    for length in range(1, longest + 1):
        path = names[:length]
        longer = rests.select(*path[:-1], F.explode(F.array_distinct("rest")).alias(path[-1]), "rest")
        if length > 1:
            counts = longer.groupBy(*path).agg(F.count(F.lit(1)).alias("sessions"))
            found.append(ScratchTable(counts.where(F.col("sessions") >= least_sessions), "viewing-paths").table)
            longer = longer.join(found[-1].select(*path), path)
        if length < longest:
            after = F.slice("rest", F.array_position("rest", F.col(path[-1])) + 1, F.size("rest"))
            grown = ScratchTable(longer.select(*path, after.alias("rest")).where(F.size("rest") > 0), "followed-paths")
            followed.remove()
            followed, rests = grown, grown.table
    followed.remove()
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found[::-1]).select(*names, "sessions")


def watch_time(events: DataFrame, key: str = "sessionId") -> DataFrame:
    """Views of each content and the time until the next later event of their
    session; the last views of a session are open and add nothing.

    Events are first put together by session and time, then each time looks at
    the next one.  Times are linked from hour to hour, so that a long session
    is spread over tasks.
    """
    content = F.when(param("en").isin(*CONTENT_EVENTS), param("contId"))
    times = session_events(events, key).groupBy("session_id", "ts_ms").agg(F.collect_set(content).alias("contents"))
    times = times.withColumn("hour", F.floor(F.col("ts_ms") / F.lit(MS_PER_HOUR)))
    later = Window.partitionBy("session_id").orderBy("hour")
    hours = times.groupBy("session_id", "hour").agg(F.min("ts_ms").alias("first")).select(
        "session_id", "hour", F.lead("first").over(later).alias("next_hour"))
    within = Window.partitionBy("session_id", "hour").orderBy("ts_ms")
    return (times.withColumn("next", F.lead("ts_ms").over(within)).join(hours, ["session_id", "hour"])
            .select(F.explode("contents").alias("cont_id"), (F.coalesce("next", "next_hour") - F.col("ts_ms")).alias("ms"))
            .groupBy("cont_id").agg(F.count(F.lit(1)).alias("views"), F.count_if(F.col("ms").isNull()).alias("open_views"),
                                    F.coalesce(F.sum("ms"), F.lit(0)).alias("watch_ms")))
