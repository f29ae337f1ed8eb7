"""From raw documents to the tokens of a training mix.

Each stage takes ``(spark, docs, data_dir)`` with the columns of ``documents``
(``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``; others are left out)
and returns what it keeps with the same columns, except for the last one.  An
empty table passes through all stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksift.llm import bpe, classifier, language, mixing, simhash, statistics
from clicksift.llm.spread import join_side
from clicksift.session import scratch_path
from clicksift.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from ``labels``, calls good.

    Null and empty texts are judged like others.  Without labels of both kinds
    nothing can be learned, and all documents get the verdict of the one kind
    there is (good if there is none).
    """
    docs = docs.select(COLUMNS)
    ensemble = classifier.learn_ensemble(
        statistics.labelled_sample(docs, read_table(spark, data_dir, "labels"), "quality"))
    return (statistics.with_counts(docs, into="_counts").where(classifier.score(ensemble, "_counts") >= 0.5)
            .select(COLUMNS))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which a language is found; it fills in for a null ``lang``.

    Null texts and texts without a letter go.  Where no document names a
    language there is nothing to learn, and every document goes.
    """
    docs = docs.select(COLUMNS)
    found = language.identify("text", language.sample_texts(docs))
    return (docs.withColumn("_found", found).where(F.col("_found.lang_pred") != "und")
            .withColumn("lang", F.coalesce("lang", F.col("_found.lang_pred"))).select(COLUMNS))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    Rows repeated under one id are one document and stay or go together.  Rows
    without an id stay.  Texts without a word, null ones included, form one
    group, of which one document stays.
    """
    docs = docs.select(COLUMNS)
    copies = (simhash.near_duplicates(docs, shingle=3, radius=3).where(F.col("doc_id") != F.col("component_id"))
              .select("doc_id"))
    return docs.join(join_side(copies), "doc_id", "left_anti")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """As much text as comes in, with the sources weighed 1, 2, 3 in turn and
    none repeated more than three times.

    Documents may occur several times, and the last of a source may be cut.
    Texts without words go.
    """
    sized = docs.select(*COLUMNS, mixing.word_count("text").alias("size"))
    mixed = mixing.mix_sources(sized, mixing.cyclic_weights(docs, "source", [1, 2, 3]), max_epochs=3)
    return mixing.repeat_texts(mixed).withColumn("n_chars", F.char_length("text").cast("long")).select(COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's token ids; ``exact`` tells that they decode to its text.

    Null and empty texts have no tokens, and decode to the empty text.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    text = F.coalesce("text", F.lit(""))
    digested = docs.select("doc_id", "lang", "source", "text", F.sha2(F.encode(text, "UTF-8"), 256).alias("digest"))
    decoded = bpe.encode_texts(digested, ranks, decoded=True)
    return decoded.select("doc_id", "lang", "source", "n_tokens", "token_ids",
                          (F.sha2("decoded", 256) == F.col("digest")).alias("exact"))


STAGES = [
    ("quality classifier", keep_good),
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_each),
    ("source mix", mix),
    ("BPE tokens", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each reads what the one before has written."""
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        folder = scratch_path(spark, f"stage{number}")
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
