"""Parquet readers for the four petition tables.

Every reader takes the folder holding the tables and returns a lazy DataFrame, so
Catalyst can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POSTS = "petition_posts"
EXPORTS = "petition_exports"
VOTES = "petition_votes"
STOP_TERMS = "stop_terms"
ANSWERS = "petition_answers"

POST_COLUMNS = ["article_id", "start", "end", "answered", "votes", "category", "title", "content"]
VOTE_COLUMNS = ["vote_id", "article_id", "voter_key", "channel", "voted_at", "received_at"]

# Declared schema of a petition row.
POST_SCHEMA = ("article_id bigint, start date, end date, answered int, votes bigint, "
               "category string, title string, content string")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def petition_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawled board dump: one row per crawled petition, copies included."""
    return read_table(spark, data_dir, POSTS).select(*POST_COLUMNS)


def petition_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export files: ``export_id, file_name, exported_at, body``."""
    return read_table(spark, data_dir, EXPORTS).select("export_id", "file_name", "exported_at", "body")


def petition_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vote event log as received, repeated deliveries included."""
    return read_table(spark, data_dir, VOTES).select(*VOTE_COLUMNS)


def petition_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Official answers: ``answer_id, article_id, answered_on``."""
    return read_table(spark, data_dir, ANSWERS).select("answer_id", "article_id", "answered_on")


def stop_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintained word lists: ``term_id, list_name, term``."""
    return read_table(spark, data_dir, STOP_TERMS).select("term_id", "list_name", "term")
