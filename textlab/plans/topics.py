"""The topics that petition bodies are about."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlab.functions.text import analyzer_words
from textlab.operators.topics import TOPICS, fit_topics, main_topics
from textlab.plans import common
from textlab.session import write_table


def body_words(posts: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """``article_id, words``: the words of each body without stop words, for bodies that have any left."""
    # A maintained list of a few hundred words.
    stops = [r[0] for r in stop_terms.filter(F.col("list_name").isin("korean", "english"))
                                     .select(F.lower("term")).distinct().collect()]
    words = F.filter(analyzer_words(F.col("content")), lambda w: ~w.isin(stops))
    return posts.filter("content is not null").select("article_id", words.alias("words")).filter(F.size("words") > 0)


def petition_topics(spark: SparkSession, data_dir: str, topics: int = TOPICS) -> DataFrame:
    """Main topic of every petition and its share of the body; the topics' heaviest words are written as a table."""
    bodies = write_table(body_words(common.posts_dedup(spark, data_dir), common.stop_terms(spark, data_dir)),
                         "body_words", key="article_id")
    fitted = fit_topics(bodies, topics)
    if fitted is None:
        return spark.createDataFrame([], "article_id bigint, topic int, share double")
    write_table(fitted.heaviest_words(), "topic_words")
    return main_topics(bodies, fitted).select("article_id", "topic", "share")
