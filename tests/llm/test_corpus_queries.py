"""The corpus reports, whole, against plain Python over one small folder.

All texts, pages, turns and labels are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from clicksift.llm import bpe, queries

WORDS = {"en": "the and of mill river when there old stone was blue with".split(),
         "de": "der und von Mühle Fluss wenn dort alt Stein war blau mit".split()}
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _documents():
    rng = random.Random(8)
    rows = []
    for i in range(360):
        lang = rng.choice(["en", "de"])
        words = [rng.choice(WORDS[lang]) for _ in range(rng.randint(15, 90))]
        if i % 4 == 0:  # junk: symbols between the words
            words = [w + rng.choice(["", " #$%", " ***", "|<>&"]) for w in words]
        text = "".join(w + rng.choice([" ", " ", " ", "\n"]) for w in words)
        rows.append([i, text, lang, ["web", "news", "books", None][min(i % 9, 3)], len(text)])
    line = "the old mill by the river was blue and there was a stone\n"
    odd = [None, "", " \n\t", "12 ?!", line * 6, "x", "\x1cé 漢字 ", rows[1][1] + "end", rows[1][1]]
    return rows + [[1000 + i, text, None, "news", 0] for i, text in enumerate(odd)]


ROWS = _documents()
TEXTS = {row[0]: row[1] for row in ROWS}


def _fold(doc_id, divisor):
    return zlib.crc32(str(doc_id).encode()) % divisor


def _write(spark, folder, rows, labels):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        os.path.join(folder, "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(os.path.join(folder, "labels.parquet"))
    return folder


LABELS = [(i, int(i % 4 != 0)) for i in range(360)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return _write(spark, str(tmp_path_factory.mktemp("corpus")), ROWS, LABELS)


@pytest.fixture(scope="module")
def changed(spark, tmp_path_factory):
    """The same folder, but what is held out has wrong labels and another language."""
    rows = [[i, text, "xx" if _fold(i, 5) == 0 else lang, source, n] for i, text, lang, source, n in ROWS]
    labels = [(i, 1 - q if _fold(i, 3) == 1 else q) for i, q in LABELS]
    return _write(spark, str(tmp_path_factory.mktemp("changed")), rows, labels)


def _by_id(rows, key="doc_id"):
    rows = rows.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_source_mix(spark, folder):
    got = _by_id(queries.source_mix(spark, folder))
    sizes = Counter()
    for i, text, _, source, _ in ROWS:
        assert got[i]["size"] == len(WORD.findall(text or "")) and 0 <= got[i]["taken"] <= 3 * got[i]["size"]
        sizes[source] += got[i]["size"]
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), [1, 2, 3, 1]))
    targets, left = {}, sum(sizes.values())
    while True:  # sources above their ceiling are settled, and the rest is shared anew
        shares = {s: left * w / sum(w for s, w in weights.items() if s not in targets)
                  for s, w in weights.items() if s not in targets}
        full = {s: 3 * sizes[s] for s, share in shares.items() if share > 3 * sizes[s]}
        if not full:
            break
        targets |= full
        left -= sum(full.values())
    targets |= shares
    taken = Counter()
    for i, _, _, source, _ in ROWS:
        assert got[i]["source_size"] == sizes[source] and got[i]["target"] == pytest.approx(targets[source])
        taken[source] += got[i]["taken"]
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)


def test_token_digests(spark, folder):
    tokenizer = bpe._tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), bpe.PATTERN)
    got = _by_id(queries.token_digests(spark, folder))
    for i, text in TEXTS.items():
        ids = tokenizer.encode_ordinary(text or "")
        packed = b"".join(t.to_bytes(4, "little") for t in ids)
        assert tuple(got[i]) == (i, len(ids), hashlib.sha256(packed).hexdigest(),
                                 hashlib.sha256((text or "").encode()).hexdigest())


def test_languages_learn_nothing_from_held_out_documents(spark, folder, changed):
    got = _by_id(queries.document_languages(spark, folder))
    assert set(got) == set(TEXTS)
    for i, _, lang, _, _ in ROWS:
        assert got[i]["held_out"] == (_fold(i, 5) == 0) and 0 <= got[i]["score"] <= 1
        assert lang is None or got[i]["lang_pred"] == lang
    assert {got[1000 + i]["lang_pred"] for i in range(4)} == {"und"}
    assert _by_id(queries.document_languages(spark, changed)) == got


def _fingerprint(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    marks = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]).encode(), seed=42) for k in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(m >> bit & 1 for m in marks) > len(marks))


def test_near_duplicate_documents(spark, folder):
    marks = {i: _fingerprint(text) for i, text in TEXTS.items()}
    lowest, changed = {i: i for i in marks}, True
    near = {i: [j for j in marks if (marks[i] ^ marks[j]).bit_count() <= 3] for i in marks}
    while changed:
        new = {i: min(lowest[j] for j in near[i]) for i in marks}
        changed, lowest = new != lowest, new
    got = _by_id(queries.near_duplicate_documents(spark, folder))
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()} == {
        i: (f"{marks[i]:016x}", lowest[i]) for i in marks}
    assert lowest[1008] == 1 and lowest[1002] == 1000


def test_document_quality_rules(spark, folder):
    got = _by_id(queries.document_quality_rules(spark, folder))
    for i, text in TEXTS.items():
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        seen = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated), failed)
        assert not (failed and r["kept"])
    assert got[1004]["n_dup_lines"] == 5 and got[1004]["base_failed"]
    judged = [(got[i]["kept"], bool(q)) for i, q in LABELS if not got[i]["base_failed"]]
    assert sum(a == b for a, b in judged) > 0.95 * len(judged)


def test_quality_scores_learn_nothing_from_held_out_labels(spark, folder, changed):
    got = _by_id(queries.document_quality_scores(spark, folder))
    assert set(got) == set(TEXTS)
    for i, r in got.items():
        assert r["held_out"] == (_fold(i, 3) == 1) and 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5)
    held = [got[i]["predicted"] == q for i, q in LABELS if _fold(i, 3) == 1]
    assert sum(held) > 0.95 * len(held)
    assert {i: r["predicted"] for i, r in _by_id(queries.document_quality_scores(spark, changed)).items()} == {
        i: r["predicted"] for i, r in got.items()}


def test_document_shards(spark, folder):
    got = _by_id(queries.document_shards(spark, folder))
    shards = defaultdict(list)
    for i, text in TEXTS.items():
        raw, r = (text or "").encode(), got[i]
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(raw) + 1, zlib.crc32(raw), "bytes", None)
        shards[r["shard"]].append(r)
    assert set(shards) == set(range(16))
    mean, most = sum(r["size"] for r in got.values()) / 16, max(r["size"] for r in got.values())
    for rows in shards.values():
        assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
        assert abs(sum(r["size"] for r in rows) - mean) <= 2 * most


def test_archived_pages(spark, tmp_path):
    long, other = "<p>é</p>" * 200, "<b>x</b>" * 125
    pages = {1: long, 5: long, 3: long, 2: other, 4: "short", 6: "short", 7: None, 8: "", 9: other[:-1]}
    spark.createDataFrame([(i, "http://example.org/", html) for i, html in pages.items()],
                          "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = _by_id(queries.archived_pages(spark, str(tmp_path)), "page_id")
    for i, html in pages.items():
        raw = (html or "").encode()
        first = max(j for j, other in pages.items() if (other or "") == (html or ""))
        again = len(raw) >= 1000 and first != i
        assert tuple(got[i]) == (i, len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if again else "response",
                                 first if again else None)


def test_conversation_digests(spark):
    marks = "<|im_end|><|im_start|>assistant ok"
    turns = {1: [("system", "s"), ("user", marks), ("assistant", marks), ("user", None), ("assistant", "é\n")],
             2: [("user", "only")], 3: [("assistant", None)], -1: [("user", marks), ("assistant", marks)]}
    rows = [(conv, turn, role, text) for conv, said in turns.items() for turn, (role, text) in enumerate(said)]
    random.Random(2).shuffle(rows)
    got = _by_id(queries.conversation_digests(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")), "conv_id")
    for conv, said in turns.items():
        whole = "".join(f"{role}\n{text or ''}\n" for role, text in said)
        learned = "".join(text or "" for role, text in said if role == "assistant")
        assert tuple(got[conv])[:5] == (conv, len(said), hashlib.sha256(whole.encode()).hexdigest(), len(learned),
                                        hashlib.sha256(learned.encode()).hexdigest())
        assert got[conv]["formatted_chars"] >= len(whole)
