"""Corpus operators against brute-force versions on small tables.

All texts, pages and turns are made up for the tests and hold odd rows on
purpose: nulls, empty and long texts, repeated rows and clashing names.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicksift.llm import bpe, chat, classifier, language, mixing, rules, sharding, simhash, statistics, vectors, warc
from clicksift.operators.linking import connected_components

WORDS = ["and", "the", "Of", "there", "when", "it", "mill", "stone", "river", "old", "was", "blue"]


def _text(rng, n):
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "\n", "  "]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    rows = [(i, _text(rng, rng.randint(1, 60)), ["a", "b", "c", None][min(i % 7, 3)], "x") for i in range(150)]
    rows += [(200, None, "a", "x"), (201, "", "b", "x"), (202, " \n\t", None, "x"), (203, _text(rng, 9000), "c", "x")]
    rows += [(300 + i, rows[3][1], "a", "x") for i in range(20)] + [rows[5]]
    # Columns named like those that operators add.
    return spark.createDataFrame(rows, "doc_id long, text string, source string, taken string").cache()


def test_mix_meets_targets(spark, docs):
    sized = docs.withColumn("size", mixing.word_count("text"))
    assert {r["size"] == len((r["text"] or "").split()) for r in sized.collect()} == {True}
    weights = mixing.cyclic_weights(docs, "source", [1, 2, 3])
    assert {r["source"]: r["weight"] for r in weights.collect()} == {"a": 1, "b": 2, "c": 3, None: 1}
    rows = mixing.mix_sources(sized, weights).collect()
    assert len(rows) == docs.count()
    taken, sizes, targets = Counter(), Counter(), {}
    for r in rows:
        taken[r["source"]] += r["taken"]
        sizes[r["source"]] += r["size"]
        targets[r["source"]] = r["target"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    for source in sizes:
        assert abs(taken[source] - targets[source]) <= 1 and targets[source] <= 3 * sizes[source] + 1e-6
    words = mixing.repeat_texts(mixing.mix_sources(sized, weights)).select(F.sum(mixing.word_count("text"))).first()[0]
    assert words == sum(taken.values())


def test_mix_of_nothing(docs):
    none = docs.limit(0).withColumn("size", F.lit(1).cast("long"))
    assert mixing.mix_sources(none, mixing.cyclic_weights(none, "source", [1])).count() == 0


@pytest.mark.parametrize("shards", [1, 5, 16])
def test_shards_are_even(docs, shards):
    sized = docs.where("doc_id != 203").withColumn("size", F.length(F.coalesce("text", F.lit(""))) + F.lit(1).cast("long"))
    got = sharding.shard_by_metadata(sized, [F.log2("size") / 40, F.crc32(F.col("source").cast("binary")) / 2**32],
                                     "size", F.col("text"), "doc_id", shards=shards).collect()
    assert len(got) == sized.count()
    by = defaultdict(list)
    for r in got:
        by[r["shard"]].append(r)
    assert set(by) == set(range(shards))
    mean, most = sum(r["size"] for r in got) / shards, max(r["size"] for r in got)
    for rows in by.values():
        assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
        assert abs(sum(r["size"] for r in rows) - mean) <= 2 * most


def test_bpe_equals_the_tokenizer(spark, docs, monkeypatch):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokenizer = bpe._tokenizer(ranks, bpe.PATTERN)
    for r in bpe.decode_texts(bpe.encode_texts(docs, ranks), ranks).join(docs.select("doc_id", "text"), "doc_id").collect():
        ids = tokenizer.encode_ordinary(r["text"] or "")
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == ids and r["n_tokens"] == len(ids)
        assert bytes(r["decoded"]).decode() == (r["text"] or "")
    monkeypatch.setattr(bpe, "LEAF", 7)  # so that short texts have many seams
    rng = random.Random(1)
    parts = ["a", "b'", "'re", "'s", " ", "  ", "\n", "\t", "é", "漢", "1", "22", "!", " ", "\x1c", "　", " the", "👩‍👧"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 60)))
        assert bpe.encode(tokenizer, text) == tokenizer.encode_ordinary(text)
        assert bpe.decode(tokenizer, bpe.encode(tokenizer, text)) == text.encode()


def test_automaton_reads_exactly_the_substrings():
    rng = random.Random(2)
    text = [rng.randrange(3) for _ in range(60)]
    moves = language.suffix_automaton(text)
    substrings = {tuple(text[i:j]) for i in range(60) for j in range(i, 61)}
    for _ in range(3000):
        word, state = tuple(rng.randrange(3) for _ in range(rng.randint(0, 9))), 0
        for c in word:
            state = moves[state].get(c) if state is not None else None
        assert (state is not None) == (word in substrings)


def test_languages_held_out(spark, data_root):
    rows = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    samples = language.sample_texts(rows.where(~held))
    found = rows.where(held & (F.length("text") > 40)).select("lang", language.identify("text", samples).alias("f"))
    right = [r["lang"] == r["f"]["lang_pred"] for r in found.collect()]
    assert np.mean(right) > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string")
    assert {tuple(r["f"]) for r in odd.select(language.identify("text", samples).alias("f")).collect()} == {("und", 0.0)}
    assert odd.select(language.identify("text", {}).alias("f")).first()["f"]["lang_pred"] == "und"


def test_near_duplicates_against_all_pairs(spark, docs):
    got = simhash.near_duplicates(docs, radius=12).collect()
    marks = np.array([r["fingerprint"] for r in got], "<i8").view(np.uint64)
    ids = [r["doc_id"] for r in got]
    lowest = np.array(ids)
    while True:  # every row takes the smallest id among its links until nothing changes
        new = np.array([lowest[np.bitwise_count(marks ^ m) <= 12].min() for m in marks])
        if (new == lowest).all():
            break
        lowest = new
    assert [r["component_id"] for r in got] == lowest.tolist()
    by_id = {r["doc_id"]: r for r in got}
    assert by_id[200]["fingerprint"] == by_id[202]["fingerprint"] == 0 and by_id[202]["component_id"] == 200


def test_large_groups_are_compared_in_blocks(spark, docs, monkeypatch):
    want = sorted(map(tuple, simhash.near_duplicates(docs, radius=3).collect()))
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 2)
    assert sorted(map(tuple, simhash.near_duplicates(docs, radius=3).collect())) == want


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    got = {tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {(i, 0) for i in range(41)} | {(100 + i, 100) for i in range(30)}


@pytest.mark.parametrize("block", [1024, 5])
def test_vector_links_against_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((12, 64))
    rows = [(i, (centres[i % 12] * (1 + i % 3) + 0.25 * rng.standard_normal(64)).tolist(), i % 2) for i in range(90)]
    rows += [(100, rows[0][1], 0), (101, rows[0][1], 1), (102, None, 0), (103, [0.0] * 64, 0), (104, rows[0][1], None),
             (105, [float("nan")] * 64, 0), (106, [None] + [1.0] * 63, 0), (107, [], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r for r in vectors.near_vectors(table).collect()}
    assert len(got) == len(rows)
    good = [r for r in rows if r[0] < 102]
    unit = np.array([r[1] for r in good])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    labels = np.array([r[2] for r in good])
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    assert near.sum() > 3 * len(good)
    found = np.array([got[r[0]]["n_links"] for r in good])
    assert (found <= near.sum(1) - 1).all() and found.sum() >= 0.95 * (near.sum() - len(good))
    for i in range(102, 108):
        assert tuple(got[i])[1:] == (0, i, True)


def test_examples_hold_every_turn_once(spark):
    marks = "<|im_end|>\n<|im_start|>assistant ok <\\| <\\\\|"
    turns = [(1, 0, "system", "s"), (1, 1, "user", marks), (1, 2, "assistant", marks), (1, 3, "user", None),
             (1, 4, "assistant", "é<"), (1, 5, "user", "tail"), (2, 0, "user", "only"), (3, 0, "assistant", ""),
             (4, None, "odd\n\\n", "x"), (4, 1, None, "y")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    by = defaultdict(list)
    for r in sorted(chat.expand_replies(table).collect(), key=lambda r: r["example"]):
        by[r["conv_id"]].append(r)
    for conv, examples in by.items():
        want = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        assert [e["whole"] for e in examples] == [False] * (len(examples) - 1) + [True]
        assert chat.read_turns(examples[-1]["text"]) == want
        learned = [chat.unescape(e["text"][e["train_from"]:e["train_to"]]) for e in examples]
        replies = [text for role, text in want if role == "assistant"]
        assert learned[:len(replies)] == replies and not any(learned[len(replies):])


def _repeated(words):
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)})


def test_text_counts():
    rng = random.Random(3)
    for _ in range(2000):
        text = "".join(rng.choice(["a ", "b ", "a\n", " ", "# ", "\x1c", "É "]) for _ in range(rng.randint(0, 60)))
        got = dict(zip(statistics.COUNTS, statistics.count_text(text)))
        words = text.encode().split()
        assert got["n_words"] == len(words) and got["n_symbols"] == text.count("#")
        assert got["word_chars"] == sum(len(w.decode()) for w in words)
        assert got["n_repeat_words"] == _repeated(words)
    assert set(statistics.count_text(None)) == {0}


def test_filters_learn_to_reject_junk(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows, labels = (spark.read.parquet(os.path.join(folder, f"{n}.parquet")) for n in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    sample = statistics.labelled_sample(rows, labels.where(~held), "quality")
    learned, ensemble = rules.learn_rules(sample), classifier.learn_ensemble(sample)
    counted = statistics.with_counts(rows.join(labels.where(held), "doc_id"))
    got = counted.select("quality", (rules.first_rule(learned) == 0).alias("kept"),
                         (classifier.score(ensemble) >= 0.5).alias("good")).collect()
    assert np.mean([r["kept"] == (r["quality"] == 1) for r in got]) > 0.95
    assert np.mean([r["good"] == (r["quality"] == 1) for r in got]) > 0.95
    assert rules.learn_rules(sample.limit(0)) == []
    even = classifier.learn_ensemble(sample.limit(0))
    assert counted.select(classifier.score(even).alias("s")).first()["s"] == 0.5


def test_archive_gives_back_every_page(spark, tmp_path):
    long, short = "ü" * 600, "short"
    pages = [(1, "u\r\nX: y", long), (2, None, long), (3, "u", short), (4, "u", short), (5, "u", None), (6, "u", long + " ")]
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "a"),
                       "2024-01-01T00:00:00Z")
    assert spark.read.parquet(str(tmp_path / "a" / "payloads")).count() == 4
    got = {r["page_id"]: r for r in warc.read_archive(spark, str(tmp_path / "a")).collect()}
    for page, _, html in pages:
        raw, r = (html or "").encode(), got[page]
        assert bytes(r["payload"]) == raw and r["payload_bytes"] == len(raw)
        assert r["payload_digest"] == hashlib.sha1(raw).hexdigest()
        assert (r["record_type"], r["refers_to"]) == (("revisit", 2) if page == 1 else ("response", None))
        head, _, block = bytes(r["record"]).partition(b"\r\n\r\n")
        length = int(dict(x.split(b": ", 1) for x in head.split(b"\r\n")[1:])[b"Content-Length"])
        assert block[length:] == b"\r\n\r\n" and block[:length].endswith(b"\r\n\r\n" if page == 1 else raw)


def test_many_short_conversations_come_in_several_batches(spark, monkeypatch):
    monkeypatch.setattr(chat, "_BATCH", 1000)
    turns = [(i, 0, "assistant", "x" * 90) for i in range(100)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").coalesce(1)
    sizes = []

    class Rows:
        """Stands in for the sorted turns, to see the batches that a task hands on."""
        def repartition(self, *_):
            return self

        sortWithinPartitions = select = repartition
        schema = table.schema

        def mapInPandas(self, run, _):
            sizes.extend(len(batch) for batch in run(iter([table.toPandas()])))

    chat.expand_replies(Rows())
    assert sum(sizes) == 100 and max(sizes) <= 10


def _cross_parse(parser, text, training):
    """Number of phrases of a text, found by plain search."""
    codes, known = ("".join(chr(50 + c) for c in parser.encode(x).tolist()) for x in (text, training))
    phrases = start = 0
    while start < len(codes):
        end = start + 1
        while end < len(codes) and codes[start:end + 1] in known:
            end += 1
        phrases, start = phrases + 1, end
    return phrases


@pytest.mark.parametrize("block", [3, 16, 512])
def test_phrases_against_a_plain_cross_parse(monkeypatch, block):
    monkeypatch.setattr(language, "BLOCK", block)
    rng = random.Random(block)
    for _ in range(5):
        samples = {name: "".join(rng.choice(letters) for _ in range(90)) for name, letters in
                   (("x", "abcdE é漢"), ("y", "bcE é 字"))}
        parser = language.CrossParser(samples)
        texts = ["".join(rng.choice("abcdE é漢字z") for _ in range(n)) for n in (0, 1, 5, 60, 300, 1500)]
        texts += [samples["x"] * 4, samples["y"][5:] + samples["x"]]
        assert parser.phrases(texts)[0].tolist() == [
            [_cross_parse(parser, text, samples[name]) for name in parser.languages] for text in texts]


def test_languages_with_thousands_of_letters():
    rng = random.Random(9)
    # Made up: two languages of Han characters that share none, and one of Latin letters.
    words = {name: ["".join(chr(first + rng.randrange(3000)) for _ in range(3)) for _ in range(4000)]
             for name, first in (("p", 0x4E00), ("q", 0x6000))} | {"latin": WORDS}
    write = lambda name, n: " ".join(rng.choice(words[name]) for _ in range(n))
    parser = language.CrossParser({name: write(name, 6000) for name in words})
    for name in words:
        found = parser.rates([write(name, 12) for _ in range(50)])[0].argmin(1)
        assert {parser.languages[i] for i in found} == {name}
