"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps of ``docs``, with the same
columns; the last one returns the packed sequences. Every stage's result is written before the next
one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlab.llm import benchmark_leaks, line_dedup, quality_sampling, sequence_packing, simhash_groups
from textlab.llm.queries import tokenizer_dir
from textlab.session import write_table
from textlab.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Importance resampling towards documents labelled good; what it doesn't draw goes."""
    sample = quality_sampling.importance_sample(docs, read_table(spark, data_dir, "labels"))
    return quality_sampling.sampled_documents(docs, sample)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lines that three documents or more repeat stay in one document only."""
    kept = line_dedup.apply_keep_bitmaps(docs, line_dedup.line_keep_bitmaps(docs))
    return kept.select(*[F.char_length("text").cast("long").alias(c) if c == "n_chars" else F.col(c)
                         for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    groups = simhash_groups.simhash_groups(docs)
    extra = groups.filter("doc_id != component_id").select(F.col("doc_id").alias("extra_id")).distinct()
    return docs.join(extra, F.col("doc_id") == F.col("extra_id"), "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    found = benchmark_leaks.benchmark_leaks(docs, read_table(spark, data_dir, "benchmark"))
    leaked = write_table(found.select(F.col("doc_id").alias("leaked_id")).distinct(), "leaked-documents")
    return docs.join(leaked, F.col("doc_id") == F.col("leaked_id"), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The remaining documents as pieces of training sequences."""
    return sequence_packing.packed_sequences(docs, tokenizer_dir())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("simhash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = write_table(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return write_table(STAGES[-1][1](spark, docs, data_dir), "training-sequences")
