"""Forecasting a petition's final votes from its first day.

Votes grow in proportion: a petition with twice the votes after a day tends to end with twice as many.
So the forecast is made on the logarithm, in two steps. The first fits how the total follows the first
day's votes. The second corrects it by what the petition is about, from its category, weekday and
words. How far it may do so is tried out on the newest training petitions, so it stays silent where the
first step already explains the votes.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlab.functions.text import analyzer_words, trim_blanks
from textlab.session import write_table

WORD_BUCKETS = 1024
HOLD_BACK = (1.0, 10.0, 100.0, 1e6)  # penalties of the second step to try; the last one silences it
LARGEST = 40.0  # logarithm of the largest forecast


def _known_after_a_day(petitions: DataFrame) -> DataFrame:
    """``petitions`` with ``log_first``, ``none_yet`` and ``traits``, from nothing that happened later."""
    category = F.concat(F.lit("category="), F.lower(F.coalesce(trim_blanks(F.col("category")), F.lit(""))))
    weekday = F.concat(F.lit("weekday="), F.coalesce(F.dayofweek("start").cast("string"), F.lit("")))
    size = F.concat(F.lit("size="), F.length(F.length(F.coalesce("content", F.lit(""))).cast("string")).cast("string"))
    words = F.array_distinct(F.concat(analyzer_words(F.col("title")), analyzer_words(F.col("content"))))
    return petitions.withColumns({
        "log_first": F.log(F.greatest("first_day", F.lit(1)).cast("double")),
        "none_yet": (F.col("first_day") == 0).cast("double"),
        "traits": F.concat(F.array(category, weekday, size), words)})


def _growth(known: DataFrame) -> PipelineModel:
    """Fits how the total follows the first day's votes."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=["log_first", "none_yet"], outputCol="growth"),
        LinearRegression(featuresCol="growth", labelCol="log_total", predictionCol="by_growth")]).fit(known)


def _traits(known: DataFrame, hold_back: float) -> PipelineModel:
    """Fits what the traits add to the first step's prediction in ``known``."""
    return Pipeline(stages=[
        HashingTF(inputCol="traits", outputCol="trait_counts", numFeatures=WORD_BUCKETS, binary=True),
        LinearRegression(featuresCol="trait_counts", labelCol="unexplained", predictionCol="by_traits",
                         regParam=hold_back)]).fit(known)


def _forecast() -> Column:
    power = F.least(F.col("by_growth") + F.nanvl("by_traits", F.lit(0.0)), F.lit(LARGEST))
    return F.greatest(F.round(F.exp(power), 3), F.col("first_day").cast("double"))


def _best_hold_back(known: DataFrame) -> float:
    """The penalty with the smallest error on the newest fifth of ``known``, learning from the rest."""
    newest = F.col("article_id") > known.select(F.percentile_approx("article_id", 0.8)).scalar()
    older, newer = known.filter(~newest), known.filter(newest)
    if newer.isEmpty():
        return HOLD_BACK[-1]

    def error(hold_back: float) -> float:
        found = _traits(older, hold_back).transform(newer)
        return found.select(F.avg(F.abs(F.col("total") - _forecast()))).first()[0]

    # The strongest penalty wins ties.
    return min(reversed(HOLD_BACK), key=error)


def forecast_totals(petitions: DataFrame, train: str = "train") -> DataFrame:
    """``article_id, first_day, total, forecast`` for the petitions that aren't marked by ``train``.

    ``petitions`` holds ``article_id, start, category, title, content, first_day, total`` and the mark, and
    should be a written table, as its order of rows decides the last digits. Forecasts are rounded to three
    digits, finite and at least ``first_day``; without training petitions they equal it.
    """
    rows = _known_after_a_day(petitions)
    known = rows.filter(train).withColumn("log_total", F.log(F.col("total").cast("double")))
    test = rows.filter(~F.col(train))
    if known.isEmpty():
        return test.select("article_id", "first_day", "total", F.col("first_day").cast("double").alias("forecast"))
    growth = _growth(known)
    explained = write_table(growth.transform(known).drop("growth").withColumn(
        "unexplained", F.col("log_total") - F.col("by_growth")), "explained_votes", key="article_id")
    traits = _traits(explained, _best_hold_back(explained))
    return traits.transform(growth.transform(test)).select("article_id", "first_day", "total", _forecast().alias("forecast"))
