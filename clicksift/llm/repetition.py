"""Periodic runs of words: stretches in which the same few words come again and again."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from clicksift.llm.spread import released, small_batches


def lyndon_lengths(words: list[int]) -> list[int]:
    """Length of the longest Lyndon word that begins at each place.

    This is the first phase of Baier's suffix sorting.  Suffixes are grouped
    by their first word.  From the highest group down, the nearest earlier
    suffix of a lower group is found for each member, and those found are moved
    into new groups just above their old ones: what they begin with is now
    known to go on with what the members begin with, once per member.  What a
    group has in common when its turn comes is that longest Lyndon word.
    """
    ranks = {word: i for i, word in enumerate(sorted(set(words)))}
    group = [ranks[word] for word in words]
    members: list[list[int]] = [[] for _ in ranks]
    for place, g in enumerate(group):
        members[g].append(place)
    common = [1] * len(ranks)
    below, above = list(range(-1, len(ranks) - 1)), list(range(1, len(ranks) + 1))
    lengths = [0] * len(words)  # 0: its group's turn has not come yet
    left = list(range(-1, len(words) - 1))
    g = len(ranks) - 1
    while g >= 0:
        size = common[g]
        own = [i for i in members[g] if group[i] == g]
        for i in own:
            lengths[i] = size
        times: dict[int, int] = {}
        for i in own:
            j = left[i]
            while j >= 0 and lengths[j]:
                left[j] = j = left[j] if left[j] < 0 or not lengths[left[j]] else left[left[j]]
            left[i] = j
            if j >= 0:
                times[j] = times.get(j, 0) + 1
        for n in sorted(set(times.values()), reverse=True):
            moved: dict[int, int] = {}
            for j, count in times.items():
                if count != n:
                    continue
                old = group[j]
                new = moved.get(old)
                if new is None:
                    new = moved[old] = len(common)
                    common.append(common[old] + n * size)
                    members.append([])
                    below.append(old)
                    above.append(above[old])
                    below[above[old]] = new
                    above[old] = new
                group[j] = new
                members[new].append(j)
        g = below[g]
    return lengths


class _Matches:
    """How far the words from (or up to) two places are equal.

    Stretches of 1, 2, 4 ... words are numbered so that equal ones have equal
    numbers.  That takes about four bytes per word for each doubling.
    """

    def __init__(self, words: np.ndarray):
        self.levels = [words]
        while 2 << (len(self.levels) - 1) <= len(words):
            last, step = self.levels[-1].astype(np.int64), 1 << (len(self.levels) - 1)
            pairs = last[:-step] * (int(last.max()) + 1) + last[step:]
            self.levels.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))

    def ahead(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Number of equal words from i and from j > i onwards."""
        found = np.zeros(len(i), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            level = self.levels[k]
            fits = j + found < len(level)
            fits[fits] = level[(i + found)[fits]] == level[(j + found)[fits]]
            found += fits.astype(np.int64) << k
        return found

    def back(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Number of equal words before i and before j > i."""
        found = np.zeros(len(i), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            level, start = self.levels[k], i - found - (1 << k)
            fits = start >= 0
            fits[fits] = level[start[fits]] == level[(j - found - (1 << k))[fits]]
            found += fits.astype(np.int64) << k
        return found


def _runs_within(words: np.ndarray, least_length: int, least_periods: int) -> np.ndarray:
    """Rows (start, length, period) of the runs in ``words``."""
    matches = _Matches(words)
    found = []
    for order in (words, words.max() - words):
        period = np.array(lyndon_lengths(order.tolist()), np.int64)
        root = np.flatnonzero(np.arange(len(words)) + period < len(words))
        period = period[root]
        back = matches.back(root, root + period)
        length = back + period + matches.ahead(root, root + period)
        long = length >= np.maximum(least_length, least_periods * period)
        found.append(np.stack([root - back, length, period], axis=1)[long])
    return np.unique(np.concatenate(found), axis=0)


#: Any run of ``max(WINDOW + 1, 4 periods)`` words consists of windows of this many words that come twice.
WINDOW = 5


def periodic_runs(words: np.ndarray, least_length: int = 6, least_periods: int = 4) -> np.ndarray:
    """Rows (start, length, period), by start and period, of all runs.

    A run is a stretch of words that repeats with its smallest period, goes on
    as far as it does so, and has at least ``least_length`` words (6 or more)
    and ``least_periods`` periods (4 or more).  Every run has a root that is a
    Lyndon word, the longest at its place, in the order of the words or in the
    reverse order.  So each place gives one candidate per order, which is
    extended both ways as far as the period goes.

    Only stretches made of windows that come twice in the text are searched:
    every run lies within one of them.
    """
    if least_length <= WINDOW or least_periods < 4:
        raise ValueError("runs of under 6 words or 4 periods are not supported")
    none = np.empty((0, 3), np.int64)
    if len(words) < least_length:
        return none
    # Equal windows have equal marks.  Different ones may too, which only makes the stretches longer.
    marks = np.zeros(len(words) - WINDOW + 1, np.uint64)
    for k in range(WINDOW):
        marks = marks * np.uint64(0x9E3779B97F4A7C15) + words[k:len(marks) + k].astype(np.uint64)
    ordered = np.sort(marks)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return none
    inside = np.concatenate([[False], np.isin(marks, twice), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    found = [none]
    for start, end in zip(edges[::2], edges[1::2]):
        if end - start + WINDOW - 1 >= least_length:
            _, stretch = np.unique(words[start:end + WINDOW - 1], return_inverse=True)
            found.append(_runs_within(stretch.astype(np.int32), least_length, least_periods) + [start, 0, 0])
    found = np.concatenate(found)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def without_repeats(n_words: int, runs: np.ndarray) -> np.ndarray:
    """Which words stay when every run keeps only its first period."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) == 0


def collapse_runs(docs: DataFrame, text: str = "text", least_length: int = 6, least_periods: int = 4) -> DataFrame:
    """Replace the text column by ``runs`` and ``collapsed``.

    ``runs`` lists (start, length, period) in words, which are separated by
    ASCII white space and counted from 0, as ``periodic_runs`` finds them.
    ``collapsed`` holds the words that stay when every run keeps only its first
    period, joined by single spaces.  Null, empty and blank texts have no runs
    and an empty ``collapsed``.  Other columns stay; those named like an added
    one are replaced.
    """
    docs = docs.drop("runs", "collapsed")
    kept = [f for f in docs.schema.fields if f.name != text]

    def one(value: str | None) -> tuple[list[dict[str, int]], str]:
        words = (value or "").encode("utf-8", "replace").split()
        known: dict[bytes, int] = {}
        runs = periodic_runs(np.array([known.setdefault(w, len(known)) for w in words], np.int64),
                             least_length, least_periods)
        if len(runs):
            words = [words[i] for i in np.flatnonzero(without_repeats(len(words), runs))]
        return [dict(zip(("start", "length", "period"), run)) for run in runs.tolist()], b" ".join(words).decode()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [one(value) for value in batch[text]]
            yield batch.drop(columns=text).assign(runs=[f[0] for f in found], collapsed=[f[1] for f in found])

    small_batches()
    added = StructType.fromDDL("runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    return docs.mapInPandas(lambda batches: released(run(batches)), StructType([*kept, *added.fields]))
