"""Things that belong together because they are linked, directly or not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksift.operators.beacons import param
from clicksift.sinks.scratch import ScratchTable


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Return (node, component) for every node linked to another one; the
    component is the smallest node reachable.  Links with a null are ignored.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours.  The number
    of passes grows with the logarithm of the longest chain.  Each step takes
    a minimum per node, which is combined before the shuffle, and a join whose
    hot nodes adaptive execution can split.  Only the links that the result
    reads stay in the shared folder.
    """
    first, second = F.col(a), F.col(b)
    edges = ScratchTable(links.where(first != second).select(
        F.greatest(first, second).alias("u"), F.least(first, second).alias("v")).distinct(), "links")
    mark, before = _fingerprint(edges.table), None
    while mark != before:
        handed = ScratchTable(_hand_over_larger(edges.table), "links")
        edges.remove()
        edges = ScratchTable(_hand_over_smaller(handed.table), "links")
        handed.remove()
        mark, before = _fingerprint(edges.table), mark
    return edges.table.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.table.select("v", "v").distinct())


def _hand_over_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return (both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .where("u != v").distinct())


def _hand_over_smaller(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
    links = F.array(F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))
    return edges.join(lowest, "u").select(F.inline(links)).where("u != v").distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def linked_identities(events: DataFrame, device_key: str = "uuid", account_key: str = "userId") -> DataFrame:
    """Every device and account with its group: those used together, directly
    or through others.

    A group is named after its smallest member (``account:...`` comes before
    ``device:...``) and tells how many devices and accounts it has.  Empty ids
    count for nothing; an id that never occurs with another is its own group.
    """
    pairs = ScratchTable(events.select(F.nullif(param(device_key), F.lit("")).alias("device"),
                                       F.nullif(param(account_key), F.lit("")).alias("account")).distinct(),
                         "identities").table
    groups = connected_components(pairs.select(F.concat(F.lit("device:"), "device").alias("device"),
                                               F.concat(F.lit("account:"), "account").alias("account")),
                                  "device", "account")
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("id")) for kind in ("device", "account")])
    identities = (pairs.select(F.inline(kinds)).where(F.col("id").isNotNull()).distinct()
                  .withColumn("node", F.concat_ws(":", "kind", "id")))
    named = identities.join(groups, "node", "left").select(
        "kind", "id", F.coalesce("component", "node").alias("group_id"))
    sizes = named.groupBy("group_id").agg(F.count_if(F.col("kind") == "device").alias("devices"),
                                          F.count_if(F.col("kind") == "account").alias("accounts"))
    return named.join(sizes, "group_id").select("kind", "id", "group_id", "devices", "accounts")
