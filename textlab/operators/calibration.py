"""Turning a classifier's scores into probabilities that can be taken at their word."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlab.operators.model import forest_fit, predict


def held_out_scores(train: DataFrame, fold: str = "fold", folds: int = 5, key: str = "article_id",
                    **fit_args) -> DataFrame:
    """``key, label, score`` of every training row, from a forest that saw only the other folds."""
    parts = [predict(forest_fit(train.filter(F.col(fold) != f), key=key, **fit_args), train.filter(F.col(fold) == f))
             for f in range(folds)]
    return reduce(DataFrame.unionByName, parts).select(key, "label", F.col("probability").alias("score"))


def fit_calibration(scores: DataFrame) -> IsotonicRegressionModel | None:
    """The non-decreasing function of ``score`` with the smallest squared error against ``label``.

    None without rows. Equal scores are put together first, so the fit sees each score once.
    """
    distinct = scores.groupBy("score").agg(F.avg("label").alias("share"), F.count(F.lit(1)).cast("double").alias("rows"))
    if distinct.isEmpty():
        return None
    return IsotonicRegression(featuresCol="score", labelCol="share", weightCol="rows").fit(distinct)


def calibrate(scores: DataFrame, model: IsotonicRegressionModel | None) -> DataFrame:
    """``scores`` with ``probability``; without a model that is the score itself.

    Between two scores that the model was fitted to, the probability rises in a straight line.
    """
    if model is None:
        return scores.withColumn("probability", F.col("score"))
    return model.setPredictionCol("probability").transform(scores)


def squared_errors(calibrated: DataFrame) -> DataFrame:
    """One row: number of rows and the mean squared error of ``score`` and of ``probability``."""
    return calibrated.agg(F.count(F.lit(1)).alias("n_rows"),
                          *[F.avg(F.pow(F.col(c) - F.col("label"), 2)).alias(f"{c}_error") for c in ("score", "probability")])
