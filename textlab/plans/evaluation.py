"""Evaluation reports over stand-in folds and predictions.

The reports accept any prediction column. These jobs feed them a fixed, deterministic
stand-in — fold ``article_id mod 5`` and prediction ``1`` when ``article_id mod 3 = 0`` —
so that the scoring logic itself can be checked exactly against SQL; the forest's own
scores come from :mod:`textlab.plans.model`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlab.operators import evaluation as E
from textlab.plans import common
from textlab.plans.features import ordered_train_test_split


def _stand_in(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ordered_train_test_split(spark, data_dir)
    return s.select("article_id", "split", "label",
                    F.when(F.col("split") == "train", F.pmod("article_id", F.lit(5))).cast("int").alias("fold"),
                    F.when(F.pmod("article_id", F.lit(3)) == 0, 1).otherwise(0).alias("prediction"))


def cv_mean_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the stand-in fold accuracies, as a percentage rounded to two decimals."""
    train = _stand_in(spark, data_dir).filter(F.col("split") == "train")
    return E.cv_mean_score(E.fold_accuracies(train))


def prediction_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows per stand-in predicted class, commonest first."""
    test = _stand_in(spark, data_dir).filter(F.col("split") == "test")
    return E.prediction_counts(test).select(F.col("prediction").cast("int"), F.col("n").cast("long"), "rank")


def prediction_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right (error 0) and wrong (error 1) stand-in predictions on the test rows."""
    rows = _stand_in(spark, data_dir)
    test = rows.filter(F.col("split") == "test").select("article_id", "label")
    preds = rows.select("article_id", "prediction")
    aligned = test.join(preds, "article_id", "left")
    return E.outcome_counts(E.prediction_error(aligned))


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct, total, accuracy and majority-class rate of the stand-in on the test rows."""
    test = _stand_in(spark, data_dir).filter(F.col("split") == "test")
    return E.accuracy(test)
