"""Prediction scoring: class counts, outcomes, accuracy and fold means."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlab.functions.numeric import percent_rint2


def prediction_error(df: DataFrame, label: str = "label", pred: str = "prediction",
                     out: str = "error") -> DataFrame:
    """Absolute difference of label and prediction: 0 right, 1 wrong."""
    return df.withColumn(out, F.abs(F.col(label) - F.col(pred)).cast("int"))


def prediction_counts(df: DataFrame, pred: str = "prediction") -> DataFrame:
    """Rows per predicted class, commonest first (ties by class)."""
    counts = df.groupBy(pred).agg(F.count(F.lit(1)).alias("n"))
    # One row per class: the ranking window is tiny.
    w = Window.orderBy(F.desc("n"), F.asc(pred))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def outcome_counts(df: DataFrame, error: str = "error") -> DataFrame:
    """Rows with error 0 and 1; both rows always present."""
    agg = df.agg(F.count(F.when(F.col(error) == 0, True)).alias("e0"),
                 F.count(F.when(F.col(error) == 1, True)).alias("e1"))
    return agg.select(F.expr("stack(2, 0, e0, 1, e1) as (error, n)")).select(
        F.col("error").cast("int"), F.col("n").cast("long"))


def accuracy(df: DataFrame, label: str = "label", pred: str = "prediction") -> DataFrame:
    """Correct and total rows, unrounded accuracy percentage and majority-class rate.

    Accuracy is 0 when nothing is right and null when there are no rows.
    """
    agg = df.agg(F.count(F.when(F.col(label) == F.col(pred), True)).alias("correct"),
                 F.count(F.lit(1)).alias("total"),
                 F.count(F.when(F.col(label) == 1, True)).alias("pos"))
    total = F.col("total")
    return agg.select(
        F.col("correct").cast("long"), total.cast("long").alias("total"),
        F.when(total > 0, F.lit(100.0) * F.col("correct") / total).alias("accuracy_pct"),
        F.when(total > 0, F.lit(100.0) * F.greatest(F.col("pos"), total - F.col("pos")) / total).alias("majority_pct"))


def fold_accuracies(df: DataFrame, fold: str = "fold", label: str = "label",
                    pred: str = "prediction") -> DataFrame:
    """Accuracy of each non-empty fold: ``fold, n_rows, accuracy``."""
    return df.groupBy(fold).agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count(F.when(F.col(label) == F.col(pred), True)) / F.count(F.lit(1))).alias("accuracy"))


def cv_mean_score(scores: DataFrame, col: str = "accuracy") -> DataFrame:
    """Number of folds and the unweighted mean accuracy as a percentage with two decimals."""
    return scores.agg(F.count(F.lit(1)).cast("int").alias("folds"),
                      percent_rint2(F.avg(col)).alias("mean_pct"))
