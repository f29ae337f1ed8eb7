"""BPE encoding and decoding of words by a walk through their prefix tree.

The ids of a word's beginning are those of the whole word up to there, unless
the last one is cut.  So one fact is enough for every prefix: its last id.  It
is the only one that may stand behind the last id of what comes before it.
"""

from __future__ import annotations

import gc
import json
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from clicksift.llm.spread import released, small_batches

#: Different words whose ids a task remembers, and letters in one tree.
_REMEMBERED, _TREE_LETTERS = 400_000, 500_000
#: Printable characters before this one are Latin letters, digits and marks on
#: which all releases of Unicode agree; their normal form is lower case.
_PLAIN_END = "\u0250"
_SHORT = (2, 1)
#: Stands for the last id of a prefix that nothing has asked for yet.
_UNKNOWN = -1
_NEVER = 1 << 60


def _byte_letters() -> dict[str, int]:
    """The letter by which vocabulary files write each byte, and the byte:
    printable ones stand for themselves, others for letters from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in plain)
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _lengths(table: dict[bytes, int]) -> dict[bytes, tuple[int, ...]]:
    """Lengths of the ids that end with the same three bytes, longest first.  One
    or two bytes may be an id anywhere."""
    found: dict[bytes, set[int]] = {}
    for raw in table:
        if len(raw) > 2:
            found.setdefault(raw[-3:], set(_SHORT)).add(len(raw))
    return {ending: tuple(sorted(lengths, reverse=True)) for ending, lengths in found.items()}


class WordEncoder:
    """Encodes like the tokenizer of a vocabulary file with word ends."""

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as lines:
            settings = json.load(lines)
        model, self.library = settings["model"], Tokenizer.from_file(path)
        self.end = model["end_of_word_suffix"] or ""
        self.byte_of = _byte_letters()
        special = settings["added_tokens"]
        if any(t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"] for t in special) or not self.end:
            raise ValueError(f"{path}: only plain special tokens and a vocabulary with word ends are supported")
        self.special = {t["content"]: t["id"] for t in special}
        self.special_places = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "$^")
        self.pattern = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.tokens = {i: token for token, i in (model["vocab"] | self.special).items()}
        # Ids by their bytes, inside a word and at its end.
        self.inner: dict[bytes, int] = {}
        self.final: dict[bytes, int] = {}
        for token, i in model["vocab"].items():
            last = token.endswith(self.end) and token != self.end
            (self.final if last else self.inner)[self._bytes(token.removesuffix(self.end) if last else token)] = i
        self.inner_lengths, self.final_lengths = _lengths(self.inner), _lengths(self.final)
        ids = model["vocab"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.halves = {ids[a + b]: (ids[a], ids[b]) for a, b in pairs}
        self.allowed: dict[tuple[int | None, int], bool] = {}
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, bytes] = {}
        self.packed: dict[int | bytes, bytes] = {i: array("i", [i]).tobytes() for i in self.special.values()}

    def _bytes(self, letters: str) -> bytes:
        return bytes(map(self.byte_of.__getitem__, letters))

    def _edge(self, token: int, side: int) -> Iterator[tuple[int, int]]:
        """The ids that stand at an edge of a token while it is put together,
        each with the rank of the merge that takes it in."""
        until = _NEVER
        yield token, until
        while token in self.halves:
            until = self.ranks[self.halves[token]]
            token = self.halves[token][side]
            yield token, until

    def _mixes(self, left: int, right: int) -> bool:
        """Whether parts of two neighbours merge before both are complete."""
        for a, a_until in self._edge(left, 1):
            for b, b_until in self._edge(right, 0):
                rank = self.ranks.get((a, b), _NEVER)
                # Of equal merges the left one comes first.
                if rank < a_until and rank <= b_until and (a, b) != (left, right):
                    return True
        return False

    def _may_follow(self, before: int | None, token: int) -> bool:
        """Whether a token can stand after another, or at the start of a word."""
        pair = (before, token)
        if pair not in self.allowed:
            if before is not None:
                found = self._may_follow(None, token) and pair not in self.ranks and not self._mixes(before, token)
            elif token in self.halves:  # some strings never come out as one id
                a, b = self.halves[token]
                found = self._may_follow(None, a) and self._may_follow(None, b) and not self._mixes(a, b)
            else:
                found = True
            self.allowed[pair] = found
        return self.allowed[pair]

    def encode_words(self, words: Iterable[bytes]) -> dict[bytes, list[int]]:
        """Ids of each word.  Sorted words are a depth-first walk of their prefix
        tree: what a word has in common with the one before is already encoded.
        Only prefixes at whose end an id may begin are looked at."""
        found: dict[bytes, list[int]] = {}
        # The last id of every prefix on the way down, and where it begins.
        lasts: list[int | None] = [None]
        starts = [0]
        allowed, inner, inner_lengths = self.allowed.get, self.inner.get, self.inner_lengths.get
        final, final_lengths = self.final.get, self.final_lengths.get
        before = b""
        for word in sorted(words):
            shared = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                shared += 1
            before, size = word, len(word)
            del lasts[shared + 1:], starts[shared + 1:]
            lasts += [_UNKNOWN] * (size - shared)
            starts += [0] * (size - shared)
            # The whole word ends with a final id, the prefixes that it needs with inner ones.
            table, lengths, waiting = final, final_lengths, [size]
            while waiting:
                end = waiting[-1]
                for length in lengths(word[end - 3:end], _SHORT) if end > 2 else _SHORT:
                    start = end - length
                    token = table(word[start:end]) if start >= 0 else None
                    if token is None:
                        continue
                    last = lasts[start]
                    if last == _UNKNOWN:
                        waiting.append(start)
                        break
                    fits = allowed((last, token))
                    if fits or fits is None and self._may_follow(last, token):
                        lasts[end], starts[end] = token, start
                        waiting.pop()
                        break
                else:
                    raise ValueError(f"no id ends {word[:end]!r}")
                table, lengths = (inner, inner_lengths) if waiting and waiting[-1] != size else (final, final_lengths)
            ids, place = [], size
            while place:
                ids.append(lasts[place])
                place = starts[place]
            ids.reverse()
            found[word] = ids
            lasts[size] = _UNKNOWN  # longer words go on with an inner id
        return found

    def _words(self, part: str) -> list[bytes]:
        """The words of a text without blanks and special tokens, in normal form."""
        if part.isprintable() and (part.isascii() or max(part) < _PLAIN_END):
            return [word.encode() for word in self.pattern.findall(part.lower())]
        words = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part))
        return [self._bytes(word) for word, _ in words]

    def _split(self, piece: str) -> list[int | bytes]:
        """Special ids and words of a text without blanks."""
        out: list[int | bytes] = []
        start = 0
        for place in self.special_places.finditer(piece):
            out += [*self._words(piece[start:place.start()]), self.special[place[0]]]
            start = place.end()
        return out + self._words(piece[start:]) if start else self._words(piece)

    def _learn(self, pieces: Iterable[str]) -> None:
        """Remember the ids of pieces and of their words, packed as 32-bit integers."""
        split = {piece: self._split(piece) for piece in pieces}
        new = {part for parts in split.values() for part in parts} - self.packed.keys()
        for word, ids in self.encode_words(word for word in new if isinstance(word, bytes)).items():
            self.packed[word] = array("i", ids).tobytes()
        for piece, parts in split.items():
            self.known[piece] = b"".join(map(self.packed.__getitem__, parts))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        # No word, special token or normal form reaches over a blank.
        split = [text.replace("\n", " ").replace("\t", " ").split(" ") for text in texts]
        if len(self.known) > _REMEMBERED:
            self._forget()
        new, size = [], 0
        for piece in set(chain.from_iterable(split)) - self.known.keys():
            new.append(piece)
            size += len(piece)
            if size > _TREE_LETTERS:
                self._learn(new)
                new, size = [], 0
        self._learn(new)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), np.int32) for pieces in split]

    def decode(self, ids: np.ndarray) -> str:
        """The vocabulary's strings of the ids, joined by blanks; unknown ids are left out."""
        return " ".join(filter(None, map(self.tokens.get, ids.tolist())))


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Replace the text column by ``token_ids``, an array of integers.

    Whole texts are encoded by the vocabulary file, which every worker reads at
    ``vocabulary``, as its own library does without adding special tokens;
    special tokens written in a text count as such.  Null, empty and blank
    texts have no ids.  Other columns stay; one named ``token_ids`` is replaced.
    """
    docs = docs.drop("token_ids")

    def run(encoder: WordEncoder, batch: pd.DataFrame) -> pd.DataFrame:
        return batch.drop(columns=text).assign(token_ids=encoder.encode([value or "" for value in batch[text]]))

    return _per_batch(docs, vocabulary, run, [f for f in docs.schema.fields if f.name != text], "token_ids array<int>")


def decode_texts(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``decoded``, the text that ``token_ids`` stand for; null gives an empty one."""
    encoded = encoded.drop("decoded")

    def run(encoder: WordEncoder, batch: pd.DataFrame) -> pd.DataFrame:
        return batch.assign(decoded=["" if ids is None else encoder.decode(ids) for ids in batch["token_ids"]])

    return _per_batch(encoded, vocabulary, run, encoded.schema.fields, "decoded string")


def _per_batch(rows: DataFrame, vocabulary: str, step, fields, added: str) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(vocabulary)
        gc.freeze()  # the collector need not walk the vocabulary again and again
        for batch in batches:
            yield step(encoder, batch)
        gc.unfreeze()

    small_batches()
    schema = StructType([*fields, *StructType.fromDDL(added).fields])
    return rows.mapInPandas(lambda batches: released(run(batches)), schema)
