"""Statistics of texts for quality filters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksift.llm.spread import released, small_batches

#: Counts of each text: words, characters in words, characters of
#: ``[#*$%&|<>]``, lines with a word that are equal to an earlier line, words
#: in windows that occur twice or more in the text, characters, letters,
#: capital letters, digits, other characters that aren't white space,
#: different words, words equal to the one before, lines with a word.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_chars", "n_letters",
          "n_capitals", "n_digits", "n_marks", "n_distinct_words", "n_same_words", "n_lines"]
#: Words in a window.
WINDOW = 8

_SPACE, _SYMBOL, _LOWER, _CAPITAL, _DIGIT, _MARK, _OTHER_SPACE = range(7)


def _kinds() -> np.ndarray:
    """The kind of each code point."""
    kinds = np.full(0x110000, _MARK, np.uint8)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            kinds[i] = _CAPITAL if c.isupper() else _LOWER
        elif c.isdigit():
            kinds[i] = _DIGIT
        elif c.isspace():
            kinds[i] = _OTHER_SPACE
    kinds[[ord(c) for c in "#*$%&|<>"]] = _SYMBOL
    kinds[[ord(c) for c in " \t\n\r\f\v"]] = _SPACE
    return kinds


_table: list[np.ndarray] = []


def repeated_words(ids: np.ndarray, window: int = WINDOW) -> int:
    """Number of words in windows that occur twice or more, the first included.

    ``ids`` numbers the words.  Windows of doubled length get numbers from the
    pairs of numbers of their halves.
    """
    if len(ids) <= window:
        return 0
    numbers, size = ids.astype(np.int64), 1
    while size < window:
        step = min(size, window - size)
        pairs = numbers[:-step] * (int(numbers.max()) + 1) + numbers[step:]
        _, numbers, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        size += step
        if len(counts) == len(numbers):
            return 0  # all different, and so are longer windows
    starts = np.flatnonzero(counts[numbers] > 1)
    covered = np.zeros(len(ids) + 1, np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + window, -1)
    return int((np.cumsum(covered[:-1]) > 0).sum())


def count_text(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text; all 0 for null."""
    if not text:
        return (0,) * len(COUNTS)
    if not _table:
        _table.append(_kinds())
    kinds = np.bincount(_table[0][np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)], minlength=7)
    raw = text.encode("utf-8", "replace")
    known: dict[bytes, int] = {}
    ids = np.array([known.setdefault(w, len(known)) for w in raw.split()], np.int64)
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    n_chars = int(kinds.sum())
    return (len(ids), n_chars - int(kinds[_SPACE]), int(kinds[_SYMBOL]), len(lines) - len(set(lines)),
            repeated_words(ids), n_chars, int(kinds[_LOWER] + kinds[_CAPITAL]), int(kinds[_CAPITAL]),
            int(kinds[_DIGIT]), int(kinds[_MARK] + kinds[_SYMBOL]), len(known),
            int((ids[1:] == ids[:-1]).sum()), len(lines))


def with_counts(docs: DataFrame, text: str = "text", into: str = "counts") -> DataFrame:
    """Add a struct column with the ``COUNTS`` of every whole text."""
    @F.pandas_udf(", ".join(f"{name} long" for name in COUNTS))
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        return released(pd.DataFrame([count_text(t) for t in texts], columns=COUNTS, dtype="int64")
                        for texts in batches)

    small_batches()
    return docs.withColumn(into, counted(text))


#: What the filters learn from: ratios that don't depend on a text's length, and its length.
RATIOS = {
    "words": ("n_words", None), "symbols_per_word": ("n_symbols", "n_words"), "marks_per_word": ("n_marks", "n_words"),
    "capitals_per_letter": ("n_capitals", "n_letters"), "digits_per_character": ("n_digits", "word_chars"),
    "characters_per_word": ("word_chars", "n_words"), "same_per_word": ("n_same_words", "n_words"),
    "repeated_per_word": ("n_repeat_words", "n_words"), "repeated_per_line": ("n_dup_lines", "n_lines"),
}


def ratio(name: str, counts: str = "counts") -> Column:
    """A value of ``RATIOS`` as a double; 0 where its divisor is 0."""
    top, bottom = RATIOS[name]
    top = F.col(f"{counts}.{top}").cast("double")
    return top if bottom is None else top / F.greatest(F.col(f"{counts}.{bottom}"), F.lit(1))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, *, doc_id: str = "doc_id", text: str = "text",
                    rows: int = 20_000) -> DataFrame:
    """Ratios and label (``label``, a double) of at most ``rows`` labelled
    documents, chosen by a hash of their id.  Rows without label are left out."""
    chosen = (labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
              .select(doc_id, F.col(label).cast("double").alias("label"))
              .orderBy(F.xxhash64(doc_id), doc_id).limit(rows))
    # At most ``rows`` pairs of numbers.
    found = with_counts(docs.select(doc_id, text).join(F.broadcast(chosen), doc_id), text)
    return found.select(doc_id, "label", *[ratio(name).alias(name) for name in RATIOS])
