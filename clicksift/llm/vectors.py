"""Near-duplicate embeddings by lattice hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksift.llm.spread import meeting_groups, saved
from clicksift.operators.linking import connected_components

#: Vectors compared in one group; larger groups are cut into blocks of this
#: size that meet two at a time.
BLOCK_ROWS = 1024


def _shortest() -> np.ndarray:
    """The 240 shortest vectors of the E8 lattice: the steps from a lattice
    point to its neighbours."""
    steps = []
    for i, j in combinations(range(8), 2):
        for a, b in product((1.0, -1.0), repeat=2):
            step = np.zeros(8)
            step[i], step[j] = a, b
            steps.append(step)
    halves = np.array(list(product((0.5, -0.5), repeat=8)))
    return np.concatenate([steps, halves[(halves < 0).sum(1) % 2 == 0]])


STEPS = _shortest()


def _even_sum(x: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates and an even sum."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(1) % 2)
    worst = np.abs(x - near)[odd].argmax(1)
    near[odd, worst] += np.where(x[odd, worst] >= near[odd, worst], 1, -1)
    return near


def nearest_points(x: np.ndarray) -> np.ndarray:
    """The nearest point of the E8 lattice to each row of 8 coordinates."""
    whole, half = _even_sum(x), _even_sum(x - 0.5) + 0.5
    closer = ((x - half) ** 2).sum(1) < ((x - whole) ** 2).sum(1)
    return np.where(closer[:, None], half, whole)


def cells(unit: np.ndarray, tables: int, width: float, probes: int, seed: int = 0) -> np.ndarray:
    """Lattice cells of unit vectors: for each row and table, the cell it lies
    in and the ``probes`` nearest cells around it.

    Tables project onto 8 directions each.  The directions of as many tables
    as the dimensions allow are at right angles, so a difference between two
    vectors cannot be large in all of them.
    """
    random = np.random.default_rng(seed)
    dimensions = unit.shape[1]
    directions: list[np.ndarray] = []
    while len(directions) < tables:
        size = max(dimensions, 8)
        turned = np.linalg.qr(random.standard_normal((size, size)))[0][:dimensions]
        directions += [turned[:, i:i + 8] for i in range(0, size - 7, 8)]
    found = np.empty((len(unit), tables, probes + 1), np.int64)
    for t, direction in enumerate(directions[:tables]):
        x = unit @ direction / width + random.uniform(0, 1, 8)
        point = nearest_points(x)
        around = np.argsort(-(x - point) @ STEPS.T, axis=1, kind="stable")[:, :probes]
        points = np.concatenate([point[:, None], point[:, None] + STEPS[around]], axis=1)
        # Twice a lattice point is whole; its coordinates stay small enough for a byte each.
        found[:, t] = np.ascontiguousarray((2 * points).astype(np.int64).astype(np.int8)).view(np.int64)[..., 0]
    return found


def _units(packed: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(packed), "<f8").reshape(len(packed), -1)


def _stars(ids: np.ndarray, unit: np.ndarray, cosine: float) -> Iterator[dict[str, int]]:
    """Links from each vector to the first of those it is connected to in the group."""
    near = unit @ unit.T >= cosine
    left = np.ones(len(ids), bool)
    for first in range(len(ids)):
        if left[first]:
            left[first] = False
            queue = [first]
            while queue:
                reached = np.flatnonzero(near[queue.pop()] & left)
                left[reached] = False
                queue.extend(reached.tolist())
                yield from ({"a": int(ids[i]), "b": int(ids[first])} for i in reached)


def near_vectors(vectors: DataFrame, *, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
                 cosine: float = 0.93, tables: int = 8, width: float = 0.17, probes: int = 1,
                 seed: int = 0) -> DataFrame:
    """Return (``vec_id``, ``n_links``, ``component_id``, ``kept``) for every row.

    Vectors of one label are linked if their cosine, in double precision, is
    at least ``cosine``.  Vectors that share a lattice cell in some table, as
    their own or a neighbouring one, are compared, which connects the groups.
    Within a group of connected vectors all are then compared, so that
    ``n_links`` also counts links that no cell showed.  ``component_id`` is
    the smallest id reachable, and its row alone is ``kept``.

    Narrower cells and fewer probes mean less work and less recall; with the
    defaults 64 dimensions give over 0.95 right at the least cosine and more
    above it.  Equal vectors are compared once and counted as often as they
    occur.  Rows whose vector is null, empty, zero or holds a null or
    non-finite number, and rows without label or id, link with nothing.
    """
    value = F.col(embedding)
    usable = (F.col(vec_id).isNotNull() & F.col(label).isNotNull() & value.isNotNull()
              & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(value, lambda x: x != 0))
    marks = [F.xxhash64(F.lit(i), F.size(value), value, F.col(label)).alias(f"_mark{i}") for i in (1, 2)]
    same = ["_mark1", "_mark2"]
    classes = (vectors.where(usable).select(vec_id, F.col(label).alias("label"), value.alias("v"), *marks)
               .groupBy(*same).agg(F.min(vec_id).alias("id"), F.count("*").alias("copies"),
                                   F.first("label").alias("label"), F.first("v").alias("v")))

    def list_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby(batch["v"].map(len)):
                raw = np.stack(rows["v"].to_numpy()).astype("<f8")
                raw /= np.abs(raw).max(1)[:, None]  # squares of large or tiny numbers would leave the range
                unit = raw / np.linalg.norm(raw, axis=1)[:, None]
                found = cells(unit, tables, width, probes, seed).reshape(len(rows), -1)
                yield rows.drop(columns="v").assign(unit=[u.tobytes() for u in unit], cells=list(found))

    label_type = vectors.schema[label].dataType.simpleString()
    id_type = vectors.schema[vec_id].dataType.simpleString()
    classes = saved(classes.mapInPandas(
        list_cells, f"_mark1 long, _mark2 long, id {id_type}, copies long, label {label_type}, unit binary, "
                    "cells array<long>"))
    listed = (classes.select("id", "label", "unit", F.posexplode("cells").alias("place", "cell"))
              .withColumn("table", F.floor(F.col("place") / (probes + 1)).cast("int"))
              .withColumn("size", F.octet_length("unit")))
    keys = ["label", "size", "table", "cell"]
    groups = (meeting_groups(listed, keys, "id", BLOCK_ROWS).groupBy(*keys, "_left", "_right")
              .agg(F.collect_list(F.struct("id", "unit")).alias("members")))

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def linked(ids: pd.Series, units: pd.Series) -> pd.Series:
        return pd.Series([list(_stars(np.asarray(i), _units(u), cosine)) for i, u in zip(ids, units)])

    links = (groups.select(F.explode(linked("members.id", "members.unit")).alias("l"))
             .select("l.a", "l.b").distinct())
    components = saved(connected_components(links, "a", "b"))
    members = classes.join(components, F.col("id") == F.col("node")).select("id", "copies", "unit", "component")
    met = (meeting_groups(members, ["component"], "id", BLOCK_ROWS).groupBy("component", "_left", "_right")
           .agg(F.collect_list(F.struct("id", "unit", "copies", "_block", "_home")).alias("m")))

    @F.pandas_udf("array<long>")
    def counted(units: pd.Series, copies: pd.Series, blocks: pd.Series, homes: pd.Series) -> pd.Series:
        out = []
        for u, c, b, home in zip(units, copies, blocks, homes):
            unit, b, home = _units(u), np.asarray(b), np.asarray(home, bool)
            near = unit @ unit.T >= cosine
            np.fill_diagonal(near, False)
            near &= (b[:, None] != b) | home[:, None]
            out.append(near @ np.asarray(c, np.int64))
        return pd.Series(out)

    others = (met.select(F.explode(F.arrays_zip(F.col("m.id").alias("id"), counted(
        "m.unit", "m.copies", "m._block", "m._home").alias("n"))).alias("x"))
        .groupBy(F.col("x.id").alias("id")).agg(F.sum("x.n").alias("others")))
    found = (classes.select(*same, "id", "copies").join(others, "id", "left")
             .join(components, F.col("id") == F.col("node"), "left")
             .select(*same, (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    rows = vectors.select(vec_id, *[F.when(usable, mark).alias(name) for mark, name in zip(marks, same)])
    return (rows.join(found, same, "left")
            .select(vec_id, F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", vec_id).alias("component_id"))
            .withColumn("kept", F.col(vec_id).eqNullSafe(F.col("component_id"))))
