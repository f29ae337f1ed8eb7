"""Near-duplicate texts by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksift.llm.spread import meeting_groups, released, saved, small_batches
from clicksift.operators.linking import connected_components

#: A fingerprint is cut into this many more pieces than bits may differ, so
#: that at least ``SHARED`` pieces of two linked fingerprints are equal.
SHARED = 2
#: Fingerprints that are compared in one group; larger groups are cut into
#: blocks of this size that meet two at a time.
BLOCK_ROWS = 4096


def fingerprint(text: str | Column, shingle: int = 3) -> Column:
    """64-bit SimHash of a text as a long.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case; shingles are ``shingle`` words joined by single spaces,
    repeats included, and a shorter text is one shingle.  A bit is set if it
    is set in over half of the shingles' XXH64 hashes (seed 42).  Null texts
    and texts without words have the fingerprint 0.
    """
    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return released(pd.Series([_simhash(t, shingle) for t in texts], dtype="int64") for texts in batches)

    small_batches()
    return hashed(text)


def _simhash(text: str | None, shingle: int) -> int:
    from xxhash import xxh64_intdigest

    # On bytes, lower() and split() know ASCII only.
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends)], "<u8")
    total = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        part = hashes[i:i + 65536].view(np.uint8).reshape(-1, 8)
        total += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<i8")[0])


class BitPlanes:
    """Fingerprints stored by bit position: plane i holds bit i of all of them."""

    def __init__(self, fingerprints: np.ndarray):
        self.values = [int(x) for x in fingerprints.view(np.uint64)]
        bits = np.unpackbits(fingerprints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        packed = np.packbits(bits.T, axis=1, bitorder="little")
        self.planes = [int.from_bytes(row.tobytes(), "little") for row in packed]

    def near(self, index: int, among: int, radius: int) -> int:
        """The set (one bit each) of those in ``among`` within ``radius``
        differing bits of fingerprint ``index``.

        The counters of all fingerprints are held bit by bit too, and start so
        high that going beyond the radius carries out of the top bit.
        """
        width = radius.bit_length()
        counters = [among if (2**width - 1 - radius) >> i & 1 else 0 for i in range(width)]
        value = self.values[index]
        for i, plane in enumerate(self.planes):
            carry = (among ^ (plane & among)) if value >> i & 1 else plane & among
            for k in range(width):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            among &= ~carry
            if not among:
                break
        return among


def _stars(fingerprints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links from each fingerprint to the first of those it is connected to in the group."""
    planes = BitPlanes(fingerprints)
    left = (1 << len(fingerprints)) - 1
    links = []
    while left:
        first = (left & -left).bit_length() - 1
        left ^= 1 << first
        queue = [first]
        while queue and left:
            near = planes.near(queue.pop(), left, radius)
            left ^= near
            while near:
                at = near.bit_length() - 1
                near ^= 1 << at
                queue.append(at)
                links.append((int(fingerprints[at]), int(fingerprints[first])))
    return links


def near_links(fingerprints: DataFrame, column: str, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within
    ``radius`` differing bits of each other, directly or through others.

    With ``radius`` + 2 pieces, two linked fingerprints agree in two pieces at
    least, so fingerprints meet once for every two pieces that they share.
    """
    pieces = radius + SHARED
    cuts = [64 * i // pieces for i in range(pieces + 1)]
    masks = [sum((1 << cuts[i + 1]) - (1 << cuts[i]) for i in pair) for pair in combinations(range(pieces), SHARED)]
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("pair"), F.col(column).bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(signed)])
    rows = (fingerprints.select(column).distinct().select(F.col(column).alias("value"), F.explode(keys).alias("k"))
            .select("value", "k.pair", "k.bits"))
    groups = (meeting_groups(rows, ["pair", "bits"], "value", BLOCK_ROWS)
              .groupBy("pair", "bits", "_left", "_right").agg(F.collect_list("value").alias("values")))

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def linked(values: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in _stars(np.array(v, "<i8"), radius)] for v in values])

    return groups.select(F.explode(linked("values")).alias("l")).select("l.a", "l.b").distinct()


def near_duplicates(docs: DataFrame, *, text: str = "text", doc_id: str = "doc_id", shingle: int = 3,
                    radius: int = 3) -> DataFrame:
    """Return (``doc_id``, ``fingerprint``, ``component_id``) for every row.

    Two documents are linked if their fingerprints differ in at most
    ``radius`` bits; ``component_id`` is the smallest id reachable, the own
    one included.  Null and empty texts share the fingerprint 0 and are linked
    like any others.  A row with a null id belongs to the group of its
    fingerprint but never names it.
    """
    marks = saved(docs.select(doc_id, fingerprint(text, shingle).alias("fingerprint")))
    links = near_links(marks, "fingerprint", radius)
    roots = connected_components(links, "a", "b")
    firsts = (marks.groupBy("fingerprint").agg(F.min(doc_id).alias("first"))
              .join(roots, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("root")))
    lowest = firsts.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = firsts.join(lowest, "root").select("fingerprint", "component_id")
    return marks.join(groups, "fingerprint").select(doc_id, "fingerprint", "component_id")
