"""Similarity jobs: TF-IDF neighbours and near-duplicate petitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlab.functions.text import analyzer_words
from textlab.operators import duplicates as D
from textlab.operators.search import best_matches
from textlab.operators.similarity import top_neighbours
from textlab.plans import common
from textlab.plans.exports import petition_upsert_from_exports
from textlab.plans.features import prepared_docs, weights_of
from textlab.session import write_table


def similar_petitions_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each normal-band petition, the five most cosine-similar others by TF-IDF title vector."""
    # The weights are read several times by the neighbour search: write them once.
    w = write_table(weights_of(prepared_docs(spark, data_dir)).select(
        F.col("article_id").alias("doc"), F.col("term_index").alias("term"), "weight"), "tfidf_postings")
    return top_neighbours(w, 5).select(F.col("doc").alias("article_id"), "rank",
                                       F.col("other").alias("other_id"), F.col("sim").alias("similarity"))


def _sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word sets of title and body, written once: extracting words from whole bodies is
    the costliest step, and the pair search reads the sets several times."""
    posts = common.posts_dedup(spark, data_dir).filter(F.col("content").isNotNull())
    text = F.concat(F.coalesce(F.col("title"), F.lit("")), F.lit(" "), F.col("content"))
    return write_table(D.word_sets(posts, "article_id", text), "word_sets")


def near_duplicate_petitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of petitions whose title-and-body word sets have Jaccard similarity of at least 0.8."""
    return D.near_duplicate_pairs(_sets(spark, data_dir), "article_id", 0.8)


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of near-duplicate petitions, labelled by their smallest id."""
    return D.clusters(_sets(spark, data_dir), "article_id", 0.8)


def petition_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten existing petitions that match the title of each petition found only in export files best."""
    posts = common.posts_dedup(spark, data_dir)
    new = petition_upsert_from_exports(spark, data_dir).join(posts.select("article_id"), "article_id", "left_anti")
    searches = new.select(F.col("article_id").alias("search_id"), analyzer_words(F.col("title")).alias("words"))
    texts = posts.select(F.col("article_id").alias("match_id"), F.concat(
        analyzer_words(F.col("title")), analyzer_words(F.col("content"))).alias("words"))
    return best_matches(searches, texts).withColumnRenamed("search_id", "article_id")
