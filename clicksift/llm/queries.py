"""Reports of the corpus operators over a data folder.

Each function takes ``(spark, data_dir)`` and returns a DataFrame with one row
per input row unless it says otherwise.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksift.llm import (bpe, chat, classifier, codebooks, language, mixing, repetition, rules, sharding, simhash,
                           statistics, vectors, warc, word_bpe)
from clicksift.llm.spread import hash_fraction, join_side, saved
from clicksift.session import scratch_path
from clicksift.sources.tables import read_table


def _remainder(divisor: int):
    """The fold of a document, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which the sources weigh
    1, 2, 3 in turn, with no source read more than three times."""
    docs = saved(read_table(spark, data_dir, "documents")
                 .select("doc_id", "source", mixing.word_count("text").alias("size")))
    weights = mixing.cyclic_weights(docs, "source", [1, 2, 3])
    return (mixing.mix_sources(docs, weights, max_epochs=3)
            .select("doc_id", "source", "size", "source_size", "target", "taken"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's tokens, and the digest of the text
    that they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = bpe.encode_texts(docs, ranks, decoded=True)
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    samples = language.sample_texts(docs.where(_remainder(5) != 0))
    return (docs.select("doc_id", (_remainder(5) == 0).alias("held_out"),
                        language.identify("text", samples).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and the near-duplicate group of each document."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Check sums, one row per conversation, of what its training examples
    hold: all its turns, and the text to be learned."""
    examples = chat.expand_replies(turns)

    @F.pandas_udf("n_turns long, turns_sha256 string, reply string")
    def read_back(texts, starts, ends, wholes):
        import pandas as pd

        out = []
        for text, start, end, whole in zip(texts, starts, ends, wholes):
            turns = chat.read_turns(text) if whole else []
            said = "".join(f"{role}\n{words}\n" for role, words in turns)
            out.append((len(turns), hashlib.sha256(said.encode()).hexdigest() if whole else None,
                        chat.unescape(text[start:end])))
        return pd.DataFrame(out, columns=["n_turns", "turns_sha256", "reply"])

    read = examples.select("conv_id", "example", F.char_length("text").alias("chars"),
                           read_back("text", "train_from", "train_to", "whole").alias("r"))
    replies = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", "r.reply"))),
                                       lambda x: x["reply"]), "")
    return (read.groupBy("conv_id")
            .agg(F.max("r.n_turns").alias("n_turns"), F.max("r.turns_sha256").alias("turns_sha256"),
                 replies.alias("learned"), F.sum("chars").alias("formatted_chars"))
            .select("conv_id", "n_turns", "turns_sha256", F.char_length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of each embedding to others of its label with cosine 0.93 or more."""
    return vectors.near_vectors(read_table(spark, data_dir, "embeddings"), cosine=0.93)


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass fixed limits on length and repetition and then a
    list of rules learned from the quality labels.  ``rule`` is the number of
    the rule that a rejected document met."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    learned = rules.learn_rules(
        statistics.labelled_sample(docs, read_table(spark, data_dir, "labels"), "quality"))
    counted = statistics.with_counts(docs).select("doc_id", "counts")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (counted.select("doc_id", *[f"counts.{name}" for name in statistics.COUNTS[:5]],
                           rules.first_rule(learned).alias("rule"))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0)))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and describe the records as read back from the archive."""
    folder = scratch_path(spark, "archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), folder, captured="1970-01-01T00:00:00Z")
    return warc.read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                                   "refers_to")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes, split by language, source and length."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32(F.encode("text", "UTF-8")), F.lit(0)).cast("long").alias("text_crc32"),
        F.xxhash64("text").alias("same_text"))
    dimensions = [hash_fraction(F.col("lang")), hash_fraction(F.col("source")), F.log2("size") / 40]
    return sharding.shard_by_metadata(docs, dimensions, "size", F.col("same_text"), "doc_id", shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is good, learned from the quality
    labels of two thirds of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(_remainder(3) != 1)
    ensemble = classifier.learn_ensemble(statistics.labelled_sample(docs, labels, "quality"))
    return (statistics.with_counts(docs).select("doc_id", (_remainder(3) == 1).alias("held_out"),
                                                classifier.score(ensemble).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding as eight numbers of codebook entries, with its squared
    error and that of all embeddings with its label."""
    whole = codebooks.whole_vectors(read_table(spark, data_dir, "embeddings"))
    books = codebooks.learn_codebooks(whole, parts=8, entries=16, rounds=6)
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    coded = saved(whole.select("vec_id", "label", codebooks.compress("whole", books).alias("c")))
    labels = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("c.error").alias("label_error"))
    code = F.array_join(F.transform("c.codes", lambda x: F.lower(F.lpad(F.hex(x), 2, "0"))), "")
    return (coded.join(join_side(labels), F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", code.alias("code"), F.col("c.error").alias("error"), "label_error",
                    F.lit(digest).alias("codebooks_sha256")))


def run_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of words in each document: how many there are, the one
    with the most periods, and check sums of all runs and of the text in which
    each run keeps only its first period."""
    found = repetition.collapse_runs(docs.select("doc_id", "text"), least_length=6, least_periods=4)
    # Runs come by start and period, and only one with more periods takes the place of another.
    longest = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(
        r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    return (found.withColumn("top", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
                    F.expr("1000 * top.length DIV top.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))


def word_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's ids in a vocabulary with word ends,
    and the digest of what they decode to."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = word_bpe.decode_texts(word_bpe.encode_texts(docs, vocabulary), vocabulary)
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
