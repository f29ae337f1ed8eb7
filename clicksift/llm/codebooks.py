"""Vector compression: each part of a vector is replaced by its nearest codebook entry."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksift.llm.spread import saved, small_batches

#: Points of a tree's leaf.
LEAF = 32
#: Larger components are taken as this one, so that squared distances stay whole 64-bit numbers.
_LARGEST = 1 << 24


@dataclass
class Tree:
    """Points halved along their widest side, level by level, down to ``leaf``
    points; for every node the corners of its box and the sum of its points."""
    order: np.ndarray
    starts: list[np.ndarray]  # first point of each node, by level, and the end
    low: list[np.ndarray]
    high: list[np.ndarray]
    total: list[np.ndarray]

    @classmethod
    def of(cls, points: np.ndarray, leaf: int) -> Tree:
        order = np.arange(len(points))
        starts = [np.array([0, len(points)])]
        while np.diff(starts[-1]).max() > leaf:
            cuts = [0]
            for a, b in zip(starts[-1][:-1], starts[-1][1:]):
                middle, inside = (a + b) // 2, points[order[a:b]]
                if b - a > 1:
                    widest = (inside.max(0) - inside.min(0)).argmax()
                    order[a:b] = order[a:b][np.argpartition(inside[:, widest], middle - a)]
                cuts += [middle, b]
            starts.append(np.array(cuts))
        sorted_points, low, high, total = points[order], [], [], []
        sums = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(sorted_points, 0)])
        for level in starts:
            filled = level[:-1] < level[1:]
            # An empty node has a box that is nearest to nothing.
            boxes = np.full((2, len(level) - 1, points.shape[1]), _LARGEST * 4)
            boxes[0, filled] = np.minimum.reduceat(sorted_points, level[:-1][filled])
            boxes[1, filled] = np.maximum.reduceat(sorted_points, level[:-1][filled])
            low.append(boxes[0])
            high.append(boxes[1])
            total.append(sums[level[1:]] - sums[level[:-1]])
        return cls(order, starts, low, high, total)


def nearest_entries(points: np.ndarray, tree: Tree, entries: np.ndarray
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each point (the first of equally near ones), and
    the number and sum of the points of each entry.

    The trees of the points and of the entries are gone down together.  Of two
    nodes, the boxes tell the least and the greatest distance.  Entries that
    are farther from a whole node than others can be are dropped for it.  Once
    one entry is left, the node is settled with its stored sum.  Points of
    leaves that stay uncertain are compared with the entries that are left.
    """
    known = Tree.of(entries, 1)
    nearest = np.zeros(len(points), np.int64)
    counts, sums = np.zeros(len(entries), np.int64), np.zeros_like(entries)
    node = group = np.zeros(1, np.int64)
    depth, detail = 0, 0
    while True:
        low, high = tree.low[depth][node], tree.high[depth][node]
        group_low, group_high = known.low[detail][group], known.high[detail][group]
        least = (np.maximum(0, np.maximum(group_low - high, low - group_high)) ** 2).sum(1)
        most = (np.maximum(abs(group_high - low), abs(high - group_low)) ** 2).sum(1)
        limit = np.full(len(tree.low[depth]), np.iinfo(np.int64).max)
        np.minimum.at(limit, node, most)
        left = least <= limit[node]
        node, group = node[left], group[left]
        last_depth, last_detail = depth == len(tree.starts) - 1, detail == len(known.starts) - 1
        if last_detail:
            alone = np.bincount(node, minlength=len(limit))[node] == 1
            chosen = known.order[known.starts[detail][group[alone]]]
            starts, ends = tree.starts[depth][node[alone]], tree.starts[depth][node[alone] + 1]
            np.add.at(counts, chosen, ends - starts)
            np.add.at(sums, chosen, tree.total[depth][node[alone]])
            for entry, start, end in zip(chosen, starts, ends):
                nearest[tree.order[start:end]] = entry
            node, group = node[~alone], group[~alone]
            if last_depth or not len(node):
                break
        else:  # both halves of each group of entries
            node, group = np.repeat(node, 2), np.stack([2 * group, 2 * group + 1], axis=1).ravel()
            there = np.diff(known.starts[detail + 1])[group] > 0
            node, group, detail = node[there], group[there], detail + 1
        if not last_depth:
            node, group, depth = np.stack([2 * node, 2 * node + 1], axis=1).ravel(), np.repeat(group, 2), depth + 1
    entry = known.order[known.starts[detail][group]]
    shortest = np.full(len(points), np.iinfo(np.int64).max)
    unsure = np.zeros(len(points), bool)
    for e in np.unique(entry):
        leaves = node[entry == e]
        places = np.concatenate([tree.order[a:b] for a, b in
                                 zip(tree.starts[depth][leaves], tree.starts[depth][leaves + 1])])
        distance = ((points[places] - entries[e]) ** 2).sum(1)
        nearer = distance < shortest[places]
        shortest[places[nearer]], nearest[places[nearer]] = distance[nearer], e
        unsure[places] = True
    np.add.at(counts, nearest[unsure], 1)
    np.add.at(sums, nearest[unsure], points[unsure])
    return nearest, counts, sums


def whole_vectors(vectors: DataFrame, *, vec_id: str = "vec_id", embedding: str = "embedding", scale: int = 4096,
                  into: str = "whole") -> DataFrame:
    """Add ``into``: every component times ``scale``, rounded down.

    Rows go whose vector is null, empty, or holds a null or non-finite number,
    as do those with another number of components than the row with the
    smallest id.
    """
    value = F.col(embedding)
    usable = value.isNotNull() & (F.size(value) > 0) & F.forall(
        value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(usable)
    size = rows.where(F.col(vec_id).isNotNull()).agg(F.min(F.struct(vec_id, F.size(value).alias("n")))["n"]).first()[0]
    bounded = F.transform(value, lambda x: F.greatest(F.lit(-_LARGEST), F.least(F.lit(_LARGEST), F.floor(
        x.cast("double") * scale))).cast("int"))
    return rows.where(F.size(value) == F.lit(size)).withColumn(into, bounded)


def _parts(rows: pd.Series, parts: int) -> list[np.ndarray]:
    """The consecutive parts of all vectors; zeros fill up the last one."""
    whole = np.stack(rows.to_numpy()).astype(np.int64)
    whole = np.pad(whole, ((0, 0), (0, -whole.shape[1] % parts)))
    return np.split(whole, parts, axis=1)


def learn_codebooks(vectors: DataFrame, *, vec_id: str = "vec_id", whole: str = "whole", parts: int = 8,
                    entries: int = 16, rounds: int = 6) -> list[np.ndarray]:
    """A codebook for each part of the vectors of ``whole_vectors``.

    Codebooks begin with the parts of the vectors with the smallest ids (those
    without id are passed over), fewer than ``entries`` if there are no more.
    In each round every part goes to its nearest entry and every entry moves to
    the mean of its parts, rounded down; entries without parts stay.

    The trees of the points are built and stored once, one per part and batch
    of rows.  A round brings back one count and sum per entry and task.
    Without vectors there are no codebooks.
    """
    first = vectors.where(F.col(vec_id).isNotNull()).orderBy(vec_id, whole).select(whole).limit(entries).toPandas()
    if first.empty:
        return []
    books = [np.ascontiguousarray(part) for part in _parts(first[whole], parts)]
    width = books[0].shape[1]

    def plant(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame([_pack(part, points) for part, points in enumerate(_parts(batch[whole], parts))])

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                points, tree = _unpack(row, width)
                _, counts, sums = nearest_entries(points, tree, books[row.part])
                yield pd.DataFrame({"part": row.part, "entry": np.arange(len(counts)), "n": counts,
                                    "total": list(sums)})

    small_batches()
    trees = saved(vectors.select(whole).mapInPandas(
        plant, "part int, points binary, placed binary, starts array<binary>, low array<binary>, high array<binary>, "
               "total array<binary>"))
    for _ in range(rounds):
        found = (trees.mapInPandas(assign, "part int, entry int, n long, total array<long>").groupBy("part", "entry")
                 .agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(width)]).alias("total")))
        books = [book.copy() for book in books]
        for row in found.where("n > 0").collect():  # one per codebook entry
            books[row["part"]][row["entry"]] = [total // row["n"] for total in row["total"]]
    return books


def _pack(part: int, points: np.ndarray) -> dict:
    tree = Tree.of(points, LEAF)
    boxes = {name: [level.tobytes() for level in getattr(tree, name)] for name in ("starts", "low", "high", "total")}
    return {"part": part, "points": points.astype("<i4").tobytes(), "placed": tree.order.tobytes()} | boxes


def _unpack(row, width: int) -> tuple[np.ndarray, Tree]:
    def levels(stored, shape):
        return [np.frombuffer(level, np.int64).reshape(shape) for level in stored]

    points = np.frombuffer(row.points, "<i4").astype(np.int64).reshape(-1, width)
    return points, Tree(np.frombuffer(row.placed, np.int64), levels(row.starts, -1),
                        *(levels(stored, (-1, width)) for stored in (row.low, row.high, row.total)))


def compress(whole: str | Column, books: list[np.ndarray]) -> Column:
    """A column with fields ``codes``, the number of the nearest entry for each
    part of a vector, and ``error``, the squared distances summed up."""
    @F.pandas_udf("codes array<int>, error long")
    def encoded(rows: pd.Series) -> pd.DataFrame:
        if not len(rows):
            return pd.DataFrame({"codes": [], "error": []})
        codes, error = [], np.zeros(len(rows), np.int64)
        for points, book in zip(_parts(rows, len(books)), books):
            nearest, _, _ = nearest_entries(points, Tree.of(points, LEAF), book)
            codes.append(nearest)
            error += ((points - book[nearest]) ** 2).sum(1)
        return pd.DataFrame({"codes": list(np.stack(codes, axis=1).astype(np.int32)), "error": error})

    return encoded(whole)
