"""Every stage of the pipeline and every operator on odd rows and on none."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clicksift.llm import chat, classifier, language, mixing, rules, sharding, simhash, statistics, vectors, warc

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
# Columns named like those that the operators add or use on the way.
CLASHING = ["counts", "size", "target", "taken", "source_size", "fingerprint", "component_id", "n_tokens", "token_ids",
            "decoded", "digest", "label", "weight", "score", "found", "shard", "slot", "value", "node", "first"]


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up documents: nulls in every column, texts without words, a very
    long one, rows that occur twice and one id with two texts."""
    german, english = "Der Hund und die Katze sind im Garten. ", "The dog and the cat are in the garden. "
    rows = [(1, english * 9, "en", "web", 1), (1, english * 9, "en", "web", 1), (2, german * 9, "de", "web", None),
            (3, None, "en", "web", 0), (4, "", "de", None, 0), (5, " \n\t ", None, "news", 4),
            (6, english * 40_000, "en", "news", 1), (None, german * 3, "de", None, 5), (7, "?!", None, None, 2),
            (8, english * 9, None, "news", 1), (9, " ", "en", "", 1), (9, german * 5, "de", "", 1),
            (None, None, None, None, None)]
    rows = spark.createDataFrame(rows, COLUMNS)
    return rows.select("*", *[F.lit("x").alias(name) for name in CLASHING])


@pytest.fixture
def folder(spark, tmp_path):
    """Made-up quality labels, one of them null, one for no document."""
    labels = [(1, 1), (2, 1), (4, 0), (5, 0), (7, 0), (8, None), (99, 1), (None, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
@pytest.mark.parametrize("empty", [False, True])
def test_stages_take_odd_rows(spark, odd, folder, name, stage, empty):
    kept = stage(spark, odd.limit(0) if empty else odd, folder)
    rows = kept.collect()
    if name != corpus_pipeline.STAGES[-1][0]:
        assert kept.columns == corpus_pipeline.COLUMNS
    if empty:
        assert rows == []
    ids = sorted(r["doc_id"] for r in rows if r["doc_id"] is not None)
    if name == "language ID" and not empty:
        assert set(ids) == {1, 2, 6, 8, 9}
    if name == "SimHash near-dedup" and not empty:
        # Documents 1 and 8 are copies; texts without a word have no bits set.
        assert {1, 2, 3} <= set(ids) and not {4, 5, 8} & set(ids)
    if name == "BPE tokens" and not empty:
        assert len(rows) == odd.count() and all(r["exact"] for r in rows)


def test_pipeline_runs_on_an_empty_table(spark, odd, folder):
    odd.limit(0).write.parquet(os.path.join(folder, "documents.parquet"))
    assert corpus_pipeline.run(spark, folder).collect() == []


@pytest.mark.parametrize("empty", [False, True])
def test_operators_keep_every_row(spark, odd, folder, empty):
    docs = odd.limit(0) if empty else odd
    rows = docs.count()
    samples = language.sample_texts(docs)
    assert docs.select(language.identify("text", samples).alias("found")).where("found IS NOT NULL").count() == rows
    assert simhash.near_duplicates(docs).count() == rows
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    sample = statistics.labelled_sample(docs, labels, "quality")
    counted = statistics.with_counts(docs)
    assert counted.where(classifier.score(classifier.learn_ensemble(sample)).between(0, 1)).count() == rows
    assert counted.where(rules.first_rule(rules.learn_rules(sample)) >= 0).count() == rows
    sized = docs.withColumn("size", mixing.word_count("text"))
    mixed = mixing.mix_sources(sized, mixing.cyclic_weights(docs, "source", [1, 2, 3]))
    assert mixed.count() == rows and mixed.where("taken > 3 * size").count() == 0
    weighed = docs.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
    shards = sharding.shard_by_metadata(weighed, [F.lit(0.5)], "size", F.xxhash64("text"), "doc_id", shards=4)
    assert shards.count() == rows and shards.where("shard NOT BETWEEN 0 AND 3").count() == 0


def test_archive_and_vectors_of_nothing(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archive(pages, str(tmp_path / "none"), captured="1970-01-01T00:00:00Z")
    assert warc.read_archive(spark, str(tmp_path / "none")).collect() == []
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vectors.near_vectors(none).collect() == []
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat.expand_replies(turns).collect() == []
