"""Ready-made jobs: each takes the session and the folder with the tables, and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textlab.llm import (benchmark_leaks, embedding_whitening, language_id, lattice_scoring, line_dedup, piece_counts,
                         quality_sampling, secret_scan, sequence_packing, simhash_groups, spelling_variants, vector_links,
                         winnowing)
from textlab.llm.next_row import with_next_row
from textlab.sources.tables import read_table


def tokenizer_dir() -> str:
    """The folder with the public vocabularies, named by the environment variable TOKENIZER_DIR."""
    return os.environ["TOKENIZER_DIR"]


def _in_fold(parts: int, part: int, key: str = "doc_id") -> Column:
    """Whether a document belongs to one of ``parts`` folds, dealt by the CRC-32 of its id."""
    return F.crc32(F.col(key).cast("string")) % parts == part


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every text, by a model that never saw one seventh of them."""
    docs = read_table(spark, data_dir, "documents")
    return lattice_scoring.score_texts(docs, _in_fold(7, 2), tokenizer_dir())


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every text, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.fit_language_model(docs.filter(~_in_fold(3, 1)))
    return language_id.predict_languages(docs, model, keep={"held_out": _in_fold(3, 1)})


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with the same label and nearly the same direction."""
    return vector_links.vector_links(read_table(spark, data_dir, "embeddings"))


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in three bits at most."""
    groups = simhash_groups.simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", simhash_groups.hex_fingerprint("fp").alias("fingerprint"), "component_id")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with the place and similarity of the best stretch."""
    return benchmark_leaks.benchmark_leaks(read_table(spark, data_dir, "documents"),
                                           read_table(spark, data_dir, "benchmark"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of credentials of each kind in every document, and where they are."""
    found = secret_scan.secret_spans(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"] != "entropy")
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in secret_scan.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(secret_scan.span_list(base), 256).alias("base_sha256"),
                        secret_scan.span_list(F.col("secrets")).alias("spans"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before and after removing those that three documents or more repeat, with a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = line_dedup.apply_keep_bitmaps(docs, line_dedup.line_keep_bitmaps(docs))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents chosen by importance resampling towards those labelled good, with their weights."""
    sample = quality_sampling.importance_sample(read_table(spark, data_dir, "documents"),
                                                read_table(spark, data_dir, "labels"))
    return sample.scores.filter(F.col("priority") >= sample.at_least)


def text_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word pieces in every text."""
    return piece_counts.count_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir())


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens packed into sequences of 2,048."""
    return sequence_packing.packed_sequences(read_table(spark, data_dir, "documents"), tokenizer_dir())


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every text and of the same text with its second half overwritten by the next document.

    The likenesses show how well a fingerprint recognises a half-changed text among others.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next_row(docs, "doc_id", {"text": F.col("text"), "marks": winnowing.compact(winnowing.winnow(F.col("text")))},
                          ["text"])
    length = F.char_length("text").cast("int")
    taken = F.least(F.floor(length / 2), F.char_length("next.text")).cast("int")
    kept = (length - F.floor(length / 2)).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("kept")), F.substring("next.text", F.lit(1), F.col("taken")))
    both = pairs.withColumns({"kept": kept, "taken": taken}).withColumn("edited", edited)
    both = both.withColumn("edited_grams", winnowing.spliced(
        F.col("edited"), F.col("kept"), F.col("taken"), winnowing.entries(F.col("marks")),
        winnowing.entries(F.col("next.marks"))))
    # Likenesses use each of these several times, so they are columns of their own.
    both = both.withColumns({"own": winnowing.hashes(F.col("marks.gram")), "changed": winnowing.hashes(F.col("edited_grams")),
                             "other": winnowing.hashes(F.col("next.marks.gram"))})
    return both.select("doc_id", F.char_length("text").cast("long").alias("n_chars"),
                       F.sha2("edited", 256).alias("edited_sha256"),
                       winnowing.as_text(F.col("marks.gram")).alias("fingerprint"),
                       winnowing.as_text(F.col("edited_grams")).alias("edited_fingerprint"),
                       winnowing.likeness(F.col("own"), F.col("changed")).alias("near_edited"),
                       winnowing.likeness(F.col("own"), F.col("other")).alias("near_next"))


def variant_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of the documents with the common form that each is probably a misspelling of.

    One run of letters in 31 loses a letter first, picked by a checksum, so that there are known errors to find.
    """
    words = spelling_variants.document_words(read_table(spark, data_dir, "documents"))
    checksum = F.crc32(F.concat(F.coalesce(F.col("key").cast("string"), F.lit("")), F.lit(":"), F.col("word")))
    shortened = spelling_variants.without_letter(F.col("word"), (F.col("sum") % F.char_length("word")).cast("int"))
    misspelt = words.filter(F.char_length("word") >= 7).withColumn("sum", checksum).select(
        F.when(F.col("sum") % 31 == 0, shortened).otherwise(F.col("word")).alias("word"))
    return spelling_variants.spelling_variants(spelling_variants.word_counts(misspelt))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen strongest components of every embedding, uncorrelated and of equal variance."""
    grid = embedding_whitening.grid_vectors(read_table(spark, data_dir, "embeddings"))
    return embedding_whitening.whiten(grid, embedding_whitening.fit_whitening(grid))
