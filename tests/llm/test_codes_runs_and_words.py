"""Vector codebooks, periodic runs and word tokens against brute force.

All texts and vectors are made up for the tests; some are odd on purpose.
"""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest

from clicksift.llm import codebooks, queries, repetition, word_bpe


def _lyndon(words):
    out = []
    for i in range(len(words)):
        j = i + 1
        while j < len(words) and words[j:] > words[i:]:
            j += 1
        out.append(j - i)
    return out


def _runs(words):
    n, out = len(words), set()
    for start in range(n):
        for period in range(1, n // 4 + 1):
            if start + period > n or start and words[start - 1] == words[start - 1 + period]:
                continue
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            shorter = any(all(words[k] == words[k + p] for k in range(start, end - p)) for p in range(1, period))
            if end - start >= max(6, 4 * period) and not shorter:
                out.add((start, end - start, period))
    return sorted(out, key=lambda r: (r[0], r[2]))


def _repeating(rng):
    letters = rng.choice([1, 2, 3, 4])
    words = [rng.randrange(letters) for _ in range(rng.randint(0, 40))]
    if words:
        start, period = rng.randrange(len(words)), rng.randint(1, 6)
        for i in range(start, len(words)):
            words[i] = words[start + (i - start) % period]
    return words + [rng.randrange(letters) for _ in range(rng.randint(0, 8))]


def test_runs_against_all_periods():
    rng = random.Random(1)
    for _ in range(1500):
        words = _repeating(rng)
        assert repetition.lyndon_lengths(words) == _lyndon(words)
        assert list(map(tuple, repetition.periodic_runs(np.array(words, np.int64)).tolist())) == _runs(words)


def test_run_digests(spark):
    rng = random.Random(2)
    texts = {i: "  ".join("abcdé"[w] for w in _repeating(rng)) for i in range(80)}
    texts |= {100: None, 101: "", 102: " \n", 103: "a " * 6, 104: "x y " * 5000}
    rows = [(i, t, "clash", "clash") for i, t in texts.items()]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed string")
    got = {r["doc_id"]: tuple(r) for r in queries.run_digests(table).collect()}
    assert len(got) == len(texts)
    for i, text in texts.items():
        words = (text or "").split()
        runs = _runs(words) if i != 104 else [(0, 10000, 2)]
        top = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        left = [w for k, w in enumerate(words) if not any(s + p <= k < s + n for s, n, p in runs)]
        digests = [hashlib.sha256(x.encode()).hexdigest()
                   for x in ("".join(f"{s},{n},{p}\n" for s, n, p in runs), " ".join(left))]
        assert got[i] == (i, len(runs), *top, 1000 * top[1] // top[2] if runs else None, *digests)
    assert repetition.collapse_runs(table.where("doc_id < 0")).count() == 0
    assert repetition.collapse_runs(table).columns == ["doc_id", "runs", "collapsed"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


PARTS = ["a", "b'", "'re", "'S", " ", "  ", "\n", "\t", "\xe9", "é", "́", "漢", "1", "²", "22", "!", "\xa0",
         "\x1c", "\x85", "　", " the", "👩‍👧", "<|endoftext|>", "<|startoftext|>", "<|END", "İ", "Σ", "ß",
         "ing", "there", "\x00", "가", "!!!!", "haha", "ааа"]


def test_word_ids_equal_the_library(vocabulary):
    from tokenizers import Tokenizer

    library, encoder = Tokenizer.from_file(vocabulary), word_bpe.WordEncoder(vocabulary)
    rng = random.Random(3)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 25))) for _ in range(4000)]
    texts.append("".join(rng.choice("abcdefgh") for _ in range(20_000)))
    for text, ids in zip(texts, encoder.encode(texts)):
        want = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == want, text
        assert encoder.decode(ids) == library.decode(want, skip_special_tokens=False)


def test_words_look_only_at_prefixes_they_need(vocabulary):
    class Counted(dict):
        looked_up = 0

        def get(self, *key):
            Counted.looked_up += 1
            return super().get(*key)

    encoder = word_bpe.WordEncoder(vocabulary)
    encoder.inner, encoder.final = Counted(encoder.inner), Counted(encoder.final)
    rng = random.Random(4)
    stems = ["understand", "information", "photograph", "international", "mill", "water"]
    words = {"".join(rng.choice(stems) for _ in range(4)).encode() for _ in range(300)}
    found = encoder.encode_words(words)
    assert found.keys() == words
    for word, ids in found.items():
        assert ids == encoder.library.encode(word.decode(), add_special_tokens=False).ids
    assert Counted.looked_up < sum(map(len, words))


def test_word_tokens_of_odd_rows(spark, vocabulary):
    rows = [(1, None, "x", "y"), (2, "", "x", "y"), (3, " \n", "x", "y"), (4, "Old mill", None, None), (4, "Old mill", "x", "y")]
    table = spark.createDataFrame(rows, "doc_id long, text string, token_ids string, decoded string")
    got = word_bpe.decode_texts(word_bpe.encode_texts(table, vocabulary), vocabulary)
    assert got.columns == ["doc_id", "token_ids", "decoded"]
    found = sorted((r["doc_id"], len(r["token_ids"]), r["decoded"]) for r in got.collect())
    assert found == [(1, 0, ""), (2, 0, ""), (3, 0, ""), (4, 2, "old</w> mill</w>"), (4, 2, "old</w> mill</w>")]
    assert word_bpe.encode_texts(table.where("doc_id < 0"), vocabulary).count() == 0


def _lloyd(points, entries, rounds):
    """Codebook and codes of one part, comparing everything with everything."""
    book = points[:entries].copy()
    for left in range(rounds, -1, -1):
        codes = ((points[:, None] - book[None]) ** 2).sum(2).argmin(1)
        for e in set(codes.tolist()) if left else ():
            book[e] = points[codes == e].sum(0) // (codes == e).sum()
    return book, codes


@pytest.mark.parametrize("spread", [1, 40, 3000])  # many ties, some, none
def test_nearest_entries_and_sums(spread):
    rng = np.random.default_rng(spread)
    for size, entries in ((1, 1), (3, 2), (700, 16), (1000, 11)):
        centres = rng.integers(-spread, spread + 1, (5, 4))
        points = centres[rng.integers(0, 5, size)] + rng.integers(-spread // 4 - 1, spread // 4 + 2, (size, 4))
        book = points[rng.integers(0, size, entries)]
        nearest, counts, sums = codebooks.nearest_entries(points, codebooks.Tree.of(points, 8), book)
        want = ((points[:, None] - book[None]) ** 2).sum(2).argmin(1)
        assert (nearest == want).all() and (counts == np.bincount(want, minlength=entries)).all()
        assert (sums == [points[want == e].sum(0) for e in range(entries)]).all()


def test_codes_against_plain_lloyd(spark):
    rng = np.random.default_rng(6)
    good = [(10 + i, (rng.integers(0, 4, 18) / 5 + rng.standard_normal(18) / 50).tolist(), i % 3 or None) for i in range(300)]
    good.append((400, good[7][1], 1))
    odd = [(1, None, 1), (2, [float("nan")] * 18, 1), (3, [None] + [1.0] * 17, 1), (4, [], 1), (5, [float("inf")] * 18, 1),
           (900, [1.0] * 5, 1)]
    table = spark.createDataFrame(good + odd, "vec_id long, embedding array<double>, label int")
    whole = codebooks.whole_vectors(table)
    books = codebooks.learn_codebooks(whole, parts=4, entries=5, rounds=3)
    got = {r["vec_id"]: r["c"] for r in whole.select("vec_id", codebooks.compress("whole", books).alias("c")).collect()}
    assert set(got) == {row[0] for row in good}
    numbers = np.floor(np.array([row[1] for row in good]) * 4096).astype(np.int64)
    error = np.zeros(len(good), np.int64)
    for k, part in enumerate(np.split(np.pad(numbers, ((0, 0), (0, 2))), 4, axis=1)):
        book, codes = _lloyd(part, 5, 3)
        assert (books[k] == book).all()
        assert [got[row[0]]["codes"][k] for row in good] == codes.tolist()
        error += ((part - book[codes]) ** 2).sum(1)
    assert [got[row[0]]["error"] for row in good] == error.tolist()
