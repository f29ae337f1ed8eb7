"""Byte-level BPE encoding and decoding."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from clicksift.llm.spread import released, small_batches

#: How a text is split before its parts are encoded.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Longest text, in characters, that is encoded in one go; also the number of
#: ids that are decoded in one go.
LEAF = 512
#: Width of the first window around a join, on either side.
WINDOW = 64

#: Places where the split pattern ends a match whatever surrounds them: ASCII
#: white space after another character, since no match holds white space behind
#: others, and common punctuation after a letter of a common script, since no
#: match holds it behind letters.
_SAFE = re.compile(r"(?<=\S)(?=[ \t\n\r\f\v])|(?<=[A-Za-zа-яА-Яא-תء-غऄ-हก-ฮ\u4e00-\u9fff가-힣ぁ-ゖァ-ヺ])"
                   r"(?=[!-/:-@\[-`{-~。、，！？：；（）《》「」『』…“”’،؟।])")


def _tokenizer(ranks_path: str, pattern: str):
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(ranks_path, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def encode(tokenizer, text: str) -> list[int]:
    """Ids of a text: the text is halved until the parts are short, and the
    parts' ids are joined pair by pair on the way back up."""
    if len(text) <= LEAF:
        return tokenizer.encode_ordinary(text)
    half = len(text) // 2
    return _join(tokenizer, text[:half], encode(tokenizer, text[:half]),
                 text[half:], encode(tokenizer, text[half:]))


def _join(tokenizer, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
    """Ids of ``left + right``.  The window around the seam grows on each side
    until it ends where the split pattern ends a match in any case, or at the
    end of the text.  The ids outside can then no longer change."""
    start = end = None
    width = WINDOW
    while start is None:
        found = [m.start() for m in _SAFE.finditer(left, max(0, len(left) - width))]
        start = found[0] if found else 0 if width >= len(left) else None
        width *= 2
    width = WINDOW
    while end is None:
        found = _SAFE.search(right, 0, min(len(right), width))
        end = found.start() if found else len(right) if width >= len(right) else None
        width *= 2
    window = tokenizer.encode_ordinary(left[start:] + right[:end])
    before = len(left_ids) - _ids_within(tokenizer, reversed(left_ids), left[start:])
    return left_ids[:before] + window + right_ids[_ids_within(tokenizer, right_ids, right[:end]):]


def _ids_within(tokenizer, ids, text: str) -> int:
    """How many of the ids, from the first, make up the bytes of the text."""
    size, count = len(text.encode()), 0
    ids = iter(ids)
    while size > 0:
        size -= len(tokenizer.decode_single_token_bytes(next(ids)))
        count += 1
    return count


def decode(tokenizer, ids: list[int]) -> bytes:
    """Bytes of the ids: those of the halves, one after the other."""
    if len(ids) <= LEAF:
        return tokenizer.decode_bytes(ids)
    half = len(ids) // 2
    return decode(tokenizer, ids[:half]) + decode(tokenizer, ids[half:])


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str = PATTERN, text: str = "text",
                 decoded: bool = False) -> DataFrame:
    """Replace the text column by ``n_tokens`` and ``token_ids``.

    ``token_ids`` holds the ids as little-endian unsigned 32-bit integers, the
    form in which training jobs read them.  Each match of the split pattern is
    encoded by the ranks of the file, which every worker reads at
    ``ranks_path``; strings of special tokens are ordinary text.  Null and
    empty texts have no tokens.  With ``decoded``, the ids are decoded again at
    once, as ``decode_texts`` does.  Other columns stay; those named like an
    added one are replaced.
    """
    def run(tokenizer, batch: pd.DataFrame) -> pd.DataFrame:
        # One text at a time: a list of ids takes many times the room of its bytes.
        ids = [np.array(encode(tokenizer, t) if t else [], "<u4").tobytes() for t in batch[text]]
        out = batch.drop(columns=text).assign(n_tokens=[len(x) // 4 for x in ids], token_ids=ids)
        return _with_decoded(tokenizer, out) if decoded else out

    docs = docs.drop("n_tokens", "token_ids", *["decoded"] * decoded)
    kept = [f for f in docs.schema.fields if f.name != text]
    return _per_batch(docs, run, ranks_path, pattern,
                      _schema(kept, "n_tokens bigint, token_ids binary" + ", decoded binary" * decoded))


def decode_texts(encoded: DataFrame, ranks_path: str, pattern: str = PATTERN) -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes that ``token_ids`` stand for."""
    encoded = encoded.drop("decoded")
    return _per_batch(encoded, _with_decoded, ranks_path, pattern, _schema(encoded.schema.fields, "decoded binary"))


def _with_decoded(tokenizer, batch: pd.DataFrame) -> pd.DataFrame:
    return batch.assign(decoded=[decode(tokenizer, np.frombuffer(x, "<u4").tolist()) for x in batch["token_ids"]])


def _per_batch(rows: DataFrame, step, ranks_path: str, pattern: str, schema) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(ranks_path, pattern)  # for this task only: it takes much memory
        for batch in batches:
            yield step(tokenizer, batch)

    small_batches()
    return rows.mapInPandas(lambda batches: released(run(batches)), schema)


def _schema(fields, added: str) -> StructType:
    return StructType([*fields, *StructType.fromDDL(added).fields])
