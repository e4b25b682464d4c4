"""Forecasts of final vote counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlab.operators.forecast import forecast_totals
from textlab.operators.splits import ordered_split
from textlab.plans import common
from textlab.plans.votes import first_day_vote_share
from textlab.session import write_table


def final_votes_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final votes of the newer petitions, forecast from their first 24 hours and learned from the older 70%.

    The mean absolute error over all forecasts is written as the table ``forecast_error``.
    """
    counted = first_day_vote_share(spark, data_dir).select("article_id", "first_day", "total")
    posts = common.posts_dedup(spark, data_dir).select("article_id", "start", "category", "title", "content")
    petitions = ordered_split(write_table(counted.join(posts, "article_id"), "first_days", key="article_id"), "article_id")
    forecasts = write_table(forecast_totals(petitions.withColumn("train", F.col("split") == "train")), "vote_forecasts")
    write_table(forecasts.agg(F.count(F.lit(1)).alias("petitions"),
                              F.avg(F.abs(F.col("total") - F.col("forecast"))).alias("mean_absolute_error")), "forecast_error")
    return forecasts
