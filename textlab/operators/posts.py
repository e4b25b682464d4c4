"""Petition table cleaning, vote-band filtering and labelling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlab.functions.text import trim_blanks

# The answer threshold of the board and the band of votes kept for classification:
# petitions with at most 100 votes are spam-like, more than 200,000 are outliers.
ANSWER_THRESHOLD = 200_000
BAND_LOW = 100
BAND_HIGH = 200_000


def deduplicate_posts(posts: DataFrame, key: str = "article_id") -> DataFrame:
    """Drop exact repeated rows, leaving one row per petition with values as delivered.

    Rows sharing the key are copies of one another, so one shuffle on the key suffices;
    the aggregate behind ``dropDuplicates`` combines copies map-side first, which keeps
    a key with very many copies cheap.
    """
    return posts.dropDuplicates([key])


def threshold_flag(df: DataFrame, col: str = "votes", threshold: int = ANSWER_THRESHOLD,
                   out: str = "answer") -> DataFrame:
    """Boolean column: the value is strictly above the threshold."""
    return df.withColumn(out, F.col(col) > F.lit(threshold))


def band_filter(df: DataFrame, col: str = "votes", low: int = BAND_LOW,
                high: int = BAND_HIGH) -> DataFrame:
    """Keep rows with ``low < value <= high``; null values drop out."""
    return df.filter((F.col(col) > F.lit(low)) & (F.col(col) <= F.lit(high)))


def above_mean_label(df: DataFrame, col: str = "votes", out: str = "label",
                     mean_out: str = "mean_votes") -> DataFrame:
    """Label 1 when the value is strictly above the mean of ``col`` over ``df``, else 0.

    The mean is a one-row aggregate evaluated once as a scalar subquery, so no row
    moves and nothing is joined.
    """
    mean = df.select(F.avg(F.col(col)).alias("m")).scalar()
    return (df.withColumn(mean_out, mean)
              .withColumn(out, (F.col(col) > F.col(mean_out)).cast("int")))


def label_petitions(posts: DataFrame, low: int = BAND_LOW, high: int = BAND_HIGH,
                    threshold: int = ANSWER_THRESHOLD, deduplicated: bool = False) -> DataFrame:
    """Normal-band petitions with the answer flag, the band mean and the above-mean label.

    Copies of a petition carry the same votes, so the band filter runs before the
    deduplication: it reaches the Parquet scan and most rows are skipped before any
    shuffle. Pass ``deduplicated=True`` when ``posts`` has one row per petition already.
    """
    kept = band_filter(posts, "votes", low, high)
    if not deduplicated:
        kept = deduplicate_posts(kept)
    kept = threshold_flag(kept, "votes", threshold, "answer")
    labelled = above_mean_label(kept, "votes", "label", "mean_votes")
    return labelled.select("article_id", "start", "category", "title", "votes", "answered",
                           "answer", "mean_votes", "label")


def category_key(col: str = "category") -> F.Column:
    """Category label with surrounding whitespace removed; null stays null."""
    return trim_blanks(F.col(col))
