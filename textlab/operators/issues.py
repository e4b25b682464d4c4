"""Words that suddenly fill the titles of new petitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textlab.functions.text import analyzer_words


def log_likelihood(a: Column, b: Column, c: Column, d: Column) -> Column:
    """G-squared of the table with rows ``a, b`` and ``c, d``: how far its rows are from equal shares."""
    total = a + b + c + d

    def cell(observed: Column, row: Column, column: Column) -> Column:
        return F.when(observed > 0, observed * F.ln(observed * total / (row * column))).otherwise(0.0)

    return 2 * (cell(a, a + b, a + c) + cell(b, a + b, b + d) + cell(c, c + d, a + c) + cell(d, c + d, b + d))


def word_surges(posts: DataFrame, stops: DataFrame, days_before: int = 28, at_least: float = 30.0) -> DataFrame:
    """Days on which a title word is much more frequent than in the ``days_before`` days before.

    Returns ``start, word, posts, posts_before, g2``. A word counts once per petition; words in ``stops``
    (column ``stop``, lower case) don't count. Petitions without a title count, those without a start
    date don't. Days without any petition in the days before have no surges.
    """
    dated = posts.filter(F.col("start").isNotNull())
    words = dated.select("start", F.explode(F.array_distinct(analyzer_words(F.col("title")))).alias("word"))
    # From here on there is one row per day and word, so a word in every title is no larger than others.
    daily = (words.groupBy("start", "word").agg(F.count(F.lit(1)).alias("posts"))
                  .join(stops, F.col("word") == F.col("stop"), "left_anti"))
    earlier = Window.orderBy(F.unix_date("start")).rangeBetween(-days_before, -1)
    # One row per day of the calendar: this window over all rows stays small.
    days = (dated.groupBy("start").agg(F.count(F.lit(1)).alias("day_posts"))
                 .withColumn("all_before", F.sum("day_posts").over(earlier)))
    own = Window.partitionBy("word").orderBy(F.unix_date("start")).rangeBetween(-days_before, -1)
    counted = (daily.withColumn("posts_before", F.coalesce(F.sum("posts").over(own), F.lit(0)))
                    .join(days.filter(F.col("all_before") > 0), "start"))
    a, c = F.col("posts"), F.col("posts_before")
    rises = a * F.col("all_before") > c * F.col("day_posts")
    return (counted.filter(rises)
                   .withColumn("g2", log_likelihood(a, F.col("day_posts") - a, c, F.col("all_before") - c))
                   .filter(F.col("g2") > at_least)
                   .select("start", "word", "posts", "posts_before", "g2"))
