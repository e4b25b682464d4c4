"""Shared building blocks of the jobs: the cleaned tables every report starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlab.operators import posts as P
from textlab.operators import tokens as T
from textlab.sources import tables


def posts_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.deduplicate_posts(tables.petition_posts(spark, data_dir))


def labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.label_petitions(tables.petition_posts(spark, data_dir))


def stop_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.stop_terms(spark, data_dir)


def title_tokens(spark: SparkSession, data_dir: str, docs: DataFrame | None = None) -> DataFrame:
    docs = labeled(spark, data_dir) if docs is None else docs
    return T.tokenize(docs, "article_id", "title")


def stopfree_words(spark: SparkSession, data_dir: str, docs: DataFrame | None = None) -> DataFrame:
    docs = labeled(spark, data_dir) if docs is None else docs
    return T.stopfree_words(docs, T.stop_set(stop_terms(spark, data_dir)))


def stopfree_tokens(spark: SparkSession, data_dir: str, docs: DataFrame | None = None) -> DataFrame:
    words = stopfree_words(spark, data_dir, docs)
    return words.select("article_id", F.posexplode("words").alias("pos", "token"))


def cleaned_titles(spark: SparkSession, data_dir: str, docs: DataFrame | None = None) -> DataFrame:
    words = stopfree_words(spark, data_dir, docs)
    return words.select("article_id", F.array_join("words", " ").alias("clean_title"))


def cloud_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    fragments = T.block_fragments(stop_terms(spark, data_dir))
    return T.cloud_tokens(stopfree_tokens(spark, data_dir), fragments)


def english_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return (stop_terms(spark, data_dir).filter(F.col("list_name") == "english")
            .select(F.lower("term").alias("stop")).distinct())
