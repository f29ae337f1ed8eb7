"""Sharding by a k-d tree over document metadata."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksift.llm.spread import earlier_totals, hash_fraction, saved

#: Cells into which each dimension, and each of the two tie-breakers, is cut.
CELLS = 1024


@dataclass(frozen=True)
class Split:
    """Rows before ``cut`` along ``dimension`` go left.  ``cut`` counts cells
    of the dimension, then of the two tie-breakers."""

    dimension: int
    cut: tuple[int, int, int]


def shard_by_metadata(docs: DataFrame, dimensions: list[Column], weight: str, group: Column, doc_id: str,
                      *, shards: int | None = None, target: int | None = None) -> DataFrame:
    """Add ``shard`` and ``slot``: shards of nearly equal total ``weight``
    that keep documents with like metadata together.

    ``dimensions`` are columns with values from 0 up to 1 (null counts as 0).
    Starting from all rows, each part is split at the weighted median along
    the dimension in which it is widest, until there are ``shards`` parts, or
    until parts reach the ``target`` weight.  Rows that share the median's
    cell are told apart by ``group``, so that equal groups stay together
    unless the median falls inside one, and then by id.  ``slot`` counts the
    rows of a shard from 0 without gaps.

    Medians come from weighted histograms of all rows, so only the finished
    splits, fewer than there are shards, reach the driver.  The tree becomes
    one column expression; that suits up to some thousand shards.  Weights
    are whole numbers above 0.  A row heavier than a shard makes its shard
    heavier; with fewer rows than shards some stay empty.
    """
    cell = lambda c: F.least(F.lit(CELLS - 1), F.floor(F.coalesce(c, F.lit(0.0)) * CELLS)).cast("int")
    rows = saved(docs.withColumn("_cells", F.array(*map(cell, dimensions)))
                 .withColumn("_group", cell(hash_fraction(group)))
                 .withColumn("_id", cell(hash_fraction(F.lit("id"), F.col(doc_id), group))))
    count, total = rows.agg(F.count("*"), F.sum(weight)).first()
    if shards is None:
        if not target:
            raise ValueError("give shards or target")
        shards = max(1, math.ceil((total or 0) / target))
    tree = _grow(rows, weight, len(dimensions), shards)
    placed = rows.withColumn("shard", _leaf(tree, 1, 0, shards))
    slotted = earlier_totals(placed.withColumn("_one", F.lit(1)), "shard",
                             hash_fraction(F.lit("slot"), F.col(doc_id)),
                             [hash_fraction(F.lit("slot"), F.col(doc_id)), doc_id, weight], "_one", "slot", count)
    return slotted.drop("_cells", "_group", "_id", "_one")


def _grow(rows: DataFrame, weight: str, dimensions: int, shards: int) -> dict[int, Split]:
    """Splits by node; the children of node n are 2n and 2n + 1."""
    tree: dict[int, Split] = {}
    parts = {1: shards}
    while parts := {node: n for node, n in parts.items() if n > 1}:
        share = F.element_at(F.create_map(*[F.lit(x) for node, n in parts.items() for x in (node, (n // 2) / n)]),
                             F.col("_node"))
        inner = rows.withColumn("_node", _node(tree, 1)).where(F.col("_node").isin(*parts))
        cuts = _cut_cells(inner, weight, share, dimensions)
        tree |= {node: Split(*cut) for node, cut in cuts.items()}
        parts = {2 * node + side: (n // 2, n - n // 2)[side]
                 for node, n in parts.items() if node in tree for side in (0, 1)}
    return tree


def _cut_cells(inner: DataFrame, weight: str, share: Column, dimensions: int) -> dict[int, tuple]:
    """For each node, the widest dimension and the cells of its weighted median."""
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("d"), F.col("_cells")[i].alias("cell"))
                                for i in range(dimensions)]))
    sums = (inner.select("_node", weight, cells.alias("c")).groupBy("_node", "c.d", "c.cell")
            .agg(F.sum(weight).alias("w")))
    width = Window.partitionBy("_node", "d")
    widest = Window.partitionBy("_node").orderBy(F.desc("width"), "d")
    sums = (sums.withColumn("width", F.max("cell").over(width) - F.min("cell").over(width))
            .withColumn("place", F.dense_rank().over(widest)).where("place = 1"))
    goal = share * F.sum("w").over(Window.partitionBy("_node"))
    found = {r["_node"]: (r["d"], (r["cell"],), r["rest"], r["w"])
             for r in _crossing(sums.withColumn("goal", goal), ["d"]).collect()}
    for tie in ("_group", "_id") if found else ():
        at = F.lit(False)
        goals = []
        for node, (dimension, cut, rest, _) in found.items():
            here = (F.col("_node") == node) & (F.col("_cells")[dimension] == cut[0])
            at = at | (here & (F.col("_group") == cut[1]) if len(cut) > 1 else here)
            goals += [F.lit(node), F.lit(float(rest))]
        sums = (inner.where(at).groupBy("_node", F.col(tie).alias("cell")).agg(F.sum(weight).alias("w"))
                .withColumn("goal", F.element_at(F.create_map(*goals), F.col("_node"))))
        for r in _crossing(sums, []).collect():
            dimension, cut, *_ = found[r["_node"]]
            found[r["_node"]] = (dimension, (*cut, r["cell"]), r["rest"], r["w"])
    # The last cell goes to the side that brings the parts closer to their shares.
    return {node: (dimension, (*cut[:2], cut[2] + (2 * rest >= w)))
            for node, (dimension, cut, rest, w) in found.items()}


def _crossing(sums: DataFrame, more: list[str]) -> DataFrame:
    """Per node, the cell in which the running weight reaches ``goal``, its
    weight ``w`` and how much of that is wanted, ``rest``."""
    order = Window.partitionBy("_node").orderBy("cell")
    run = F.sum("w").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (sums.withColumn("run", run).where("run >= goal - 1e-6")
            .withColumn("n", F.row_number().over(order)).where("n = 1")
            .select("_node", *more, "cell", "w", (F.col("goal") - F.col("run") + F.col("w")).alias("rest")))


def _goes_left(split: Split) -> Column:
    value, (cell, group, last) = F.col("_cells")[split.dimension], split.cut
    return (value < cell) | ((value == cell) & ((F.col("_group") < group) |
                                                ((F.col("_group") == group) & (F.col("_id") < last))))


def _node(tree: dict[int, Split], node: int) -> Column:
    if node not in tree:
        return F.lit(node)
    return F.when(_goes_left(tree[node]), _node(tree, 2 * node)).otherwise(_node(tree, 2 * node + 1))


def _leaf(tree: dict[int, Split], node: int, first: int, shards: int) -> Column:
    if node not in tree:
        return F.lit(first)
    left = shards // 2
    return F.when(_goes_left(tree[node]), _leaf(tree, 2 * node, first, left)).otherwise(
        _leaf(tree, 2 * node + 1, first + left, shards - left))
