"""Language identification by cross-parsing."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksift.llm.spread import released, small_batches

#: Characters that are parsed one after another; longer texts are cut into
#: blocks that are parsed side by side and then fitted together.
BLOCK = 512
_OTHER_LETTER, _GAP = 0, 1


def sample_texts(labelled: DataFrame, *, text: str = "text", lang: str = "lang", texts_per_language: int = 200,
                 characters: int = 30_000) -> dict[str, str]:
    """Training text for each language: at most ``characters`` characters,
    taken in passages from at most ``texts_per_language`` different texts.

    Texts, and the place of the passage in each, are chosen by hash; the fewer
    texts a language has, the longer are the passages.  Copies count once, so
    that a text with many copies does not crowd out the others.  Rows without
    text or language are left out.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull() & (F.length(text) > 0))
    rows = rows.select(F.col(lang).alias("lang"), F.xxhash64(text).alias("mark"), F.col(text).alias("text"))
    order = Window.partitionBy("lang").orderBy("mark")
    # The first ones of each part of a language come first, so that no task
    # gets the candidates of a whole language.
    part = Window.partitionBy("lang", F.pmod("mark", F.lit(16))).orderBy("mark")
    marks = (rows.groupBy("lang", "mark").count()
             .withColumn("n", F.row_number().over(part)).where(F.col("n") <= texts_per_language)
             .withColumn("n", F.row_number().over(order)).where(F.col("n") <= texts_per_language)
             .withColumn("texts", F.count("*").over(Window.partitionBy("lang"))).select("lang", "mark", "texts"))
    # Twice an equal share each, since some texts are shorter.
    share = F.ceil(2 * characters / F.col("texts")).cast("int")
    places = F.greatest(F.lit(1), F.length("text") - share + 1)
    passage = F.substring("text", (F.pmod("mark", places) + 1).cast("int"), share)
    # One row per language and chosen text: a bounded table.
    chosen = (rows.join(F.broadcast(marks), ["lang", "mark"]).groupBy("lang", "mark")
              .agg(F.min(passage).alias("text")))
    found: dict[str, list[str]] = {}
    for row in chosen.orderBy("lang", "mark").collect():
        found.setdefault(row["lang"], []).append(row["text"])
    return {name: "\n".join(texts)[:characters] for name, texts in found.items()}


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads exactly the substrings
    of ``codes`` from state 0."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for code in codes:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and code not in moves[p]:
            moves[p][code] = state
            p = link[p]
        if p >= 0:
            q = moves[p][code]
            if length[q] == length[p] + 1:
                link[state] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(code) == q:
                    moves[p][code] = copy
                    p = link[p]
                link[q] = link[state] = copy
        last = state
    return moves


class PhraseTable:
    """A suffix automaton in two arrays.

    State s goes on with letter c if cell ``base[s] + c`` belongs to s; the
    cell also holds the next state.  Each transition takes one cell, however
    many letters there are.
    """

    def __init__(self, codes: list[int], letters: int):
        moves = suffix_automaton(codes)
        #: The state after a letter that the training text doesn't have: nothing goes on from it.
        self.dead = len(moves)
        self.base = np.zeros(len(moves) + 1, np.int32)
        taken = bytearray(3 * len(codes) + 4 * letters + 8)
        owner, target = [], []
        place, free = letters, letters  # cells before these belong to no state
        for state in sorted(range(len(moves)), key=lambda s: -len(moves[s])):
            out = moves[state]
            if len(out) > 1:
                while any(taken[place + c] for c in out):
                    place += 1
                start = place
            elif out:  # single transitions fill the gaps
                while taken[free]:
                    free += 1
                start = free - next(iter(out))
            else:
                continue
            self.base[state] = start
            for c, to in out.items():
                taken[start + c] = 1
                owner.append((start + c, state))
                target.append(to)
            if start + 2 * letters + 1 > len(taken) - letters:
                taken.extend(bytes(len(taken)))
        at, states = np.array(owner or [(0, -1)]).T
        self.cells = np.full(int(self.base.max()) + letters + 1, -1, np.int64)
        self.cells[at] = states << 32 | np.array(target or [0])
        #: The state after a phrase's first letter.
        self.first = np.full(letters, self.dead, np.int32)
        for c, to in moves[0].items():
            self.first[c] = to

    def step(self, state: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The states after one more letter, and where a phrase begins with it."""
        cell = self.cells[self.base[state] + code]
        begins = cell >> 32 != state
        return np.where(begins, self.first[code], cell & 0xFFFFFFFF).astype(np.int32), begins

    def phrases(self, columns: np.ndarray, sizes: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Number of phrases that begin in each block.

        ``columns`` holds the letters of one block per column, ``sizes`` their
        numbers, the largest first, and ``before`` the block that each one
        continues, or -1.  All blocks are first parsed as if a phrase began
        with them.  Then each is entered from the end of the one before: once a
        phrase begins where one began the first time, the rest is the same.
        """
        begun = np.zeros(columns.shape, bool)
        ends = np.full(len(sizes), self.dead, np.int32)
        for i in range(len(columns)):
            n = np.searchsorted(-sizes, -i, "left")
            ends[:n], begun[i, :n] = self.step(ends[:n], columns[i, :n])
        first, first_ends = begun.sum(0), ends.copy()
        counts = first.copy()
        entered = np.flatnonzero(before >= 0)
        while len(entered):
            state = ends[before[entered]]
            blocks, count, known = entered, np.zeros(len(entered), np.int64), np.zeros(len(entered), np.int64)
            changed = []
            for i in range(len(columns) + 1):
                over = sizes[blocks] == i
                if over.any():  # no common phrase: the next block is entered from another state than before
                    done = blocks[over]
                    counts[done] = count[over]
                    changed.append(done[ends[done] != state[over]])
                    ends[done] = state[over]
                    blocks, state, count, known = (x[~over] for x in (blocks, state, count, known))
                if not len(blocks):
                    break
                state, begins = self.step(state, columns[i, blocks])
                count, known = count + begins, known + begun[i, blocks]
                met = begins & begun[i, blocks]
                if met.any():
                    done = blocks[met]
                    counts[done] = (count + first[blocks] - known)[met]
                    changed.append(done[ends[done] != first_ends[done]])
                    ends[done] = first_ends[done]
                    blocks, state, count, known = (x[~met] for x in (blocks, state, count, known))
            entered = np.flatnonzero(np.isin(before, np.concatenate(changed))) if changed else entered[:0]
        return counts


class CrossParser:
    """Counts the phrases that a text needs when each is the longest match in
    a language's training text, or a single letter that it doesn't have.

    Letters count without regard to case, and all other characters are alike.
    """

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        self.code = np.full(0x110000, _GAP, np.int32)
        self.code[np.fromiter((unicodedata.category(chr(i))[0] == "L" for i in range(0x110000)), bool)] = _OTHER_LETTER
        seen = sorted({c for text in samples.values() for c in text.lower() if c.isalpha()})
        for i, c in enumerate(seen, 2):
            for x in {c, c.upper()}:
                if len(x) == 1:
                    self.code[ord(x)] = i
        self.tables = [PhraseTable([c for c in self.encode(samples[name]).tolist() if c != _OTHER_LETTER], len(seen) + 2)
                       for name in self.languages]
        #: Bits that it takes to point at a phrase in the training text.
        self.bits = np.array([np.log2(len(samples[name]) + 2) for name in self.languages])

    def encode(self, text: str) -> np.ndarray:
        return self.code[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases of each text by language, and which texts have a letter."""
        codes = [self.encode(text) for text in texts]
        sizes = np.array([len(c) for c in codes])
        has_letter = np.array([bool((c != _GAP).any()) for c in codes], bool)
        blocks = -(-sizes // BLOCK)
        owner = np.repeat(np.arange(len(texts)), blocks)
        if not len(owner):
            return np.zeros((len(texts), len(self.tables)), np.int64), has_letter
        lengths = np.full(len(owner), BLOCK)
        ends = np.cumsum(blocks) - 1
        lengths[ends[blocks > 0]] = (sizes - (blocks - 1) * BLOCK)[blocks > 0]
        grid = np.zeros((len(owner), BLOCK), np.int32)
        grid[np.arange(BLOCK) < lengths[:, None]] = np.concatenate(codes)
        order = np.argsort(-lengths, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        # The block before, where it is of the same text.
        before = np.where(np.diff(owner, prepend=-1) == 0, np.concatenate([[-1], place[:-1]]), -1)[order]
        columns = np.ascontiguousarray(grid[order].T)
        found = [np.bincount(owner[order], table.phrases(columns, lengths[order], before), len(texts))
                 for table in self.tables]
        return np.stack(found, axis=1).astype(np.int64), has_letter

    def rates(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character of each text by language, and which texts have a letter."""
        phrases, has_letter = self.phrases(texts)
        return phrases * self.bits / np.maximum([len(text) for text in texts], 1)[:, None], has_letter


def _predictions(parser: CrossParser | None, texts: pd.Series) -> pd.DataFrame:
    out = pd.DataFrame({"lang_pred": "und", "score": np.zeros(len(texts))})
    if parser is None:
        return out
    names = np.array(parser.languages, object)
    known = texts.fillna("").tolist()
    start = 0
    while start < len(known):  # texts of four million characters at a time
        size, end = 0, start
        while end < len(known) and (end == start or size + len(known[end]) <= 4_000_000):
            size += len(known[end])
            end += 1
        rates, has_letter = parser.rates(known[start:end])
        best = rates.argmin(1)
        odds = np.exp2(8 * (rates.min(1)[:, None] - rates))
        rows = np.arange(start, end)[has_letter]
        out.loc[rows, "lang_pred"] = names[best[has_letter]]
        out.loc[rows, "score"] = (1 / odds.sum(1))[has_letter]
        start = end
    return out


def identify(text: str | Column, samples: dict[str, str]) -> Column:
    """A column with fields ``lang_pred`` and ``score`` for a text column.

    Each text is cut into phrases, every one the longest match from its place
    in a language's training text.  Few long phrases mean little cross
    entropy, and the language with the fewest, weighed by the bits that a
    phrase takes, wins; ties go to the first name.  The score is the winner's
    share when each language counts by its likelihood for eight average
    characters.  Null texts and texts without a letter are ``und``, score 0,
    as is everything if no language was learned.
    """
    parser = CrossParser(samples) if samples else None  # built once and sent to all tasks

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        return released(_predictions(parser, texts) for texts in batches)

    small_batches()
    return predict(text)
