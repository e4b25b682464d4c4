"""Word-pair collocations scored by Dunning's log-likelihood ratio."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cell(o: Column, e: Column) -> Column:
    return F.when(o > 0, o * F.log(o / e)).otherwise(F.lit(0.0))


def collocations(words: DataFrame, key: str, order_cols: list[str], col: str,
                 threshold: float = 30.0) -> DataFrame:
    """Adjacent pairs ``(w1, w2)`` within one document with ``G2 > threshold``.

    ``G2 = 2 * sum(O * ln(O / E))`` over the 2x2 contingency table of the pair, with
    margins taken over all adjacent pairs as first and as second word; empty cells are
    skipped. Pairs never span documents. Returns ``w1, w2, pair_count, g2``.
    """
    w = Window.partitionBy(key).orderBy(*order_cols)
    pairs = (words.select(key, *order_cols, F.col(col).alias("w1"),
                          F.lead(col).over(w).alias("w2"))
                  .filter(F.col("w2").isNotNull())
                  .select("w1", "w2"))
    pair_counts = pairs.groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("c12"))
    firsts = pairs.groupBy("w1").agg(F.count(F.lit(1)).alias("c1"))
    seconds = pairs.groupBy("w2").agg(F.count(F.lit(1)).alias("c2"))
    total = pairs.select(F.count(F.lit(1)).cast("double")).scalar()
    t = (pair_counts.join(firsts, "w1").join(seconds, "w2")
                    .withColumn("n", total)
                    .withColumn("c12d", F.col("c12").cast("double"))
                    .withColumn("c1d", F.col("c1").cast("double"))
                    .withColumn("c2d", F.col("c2").cast("double")))
    n, c12, c1, c2 = F.col("n"), F.col("c12d"), F.col("c1d"), F.col("c2d")
    g2 = F.lit(2.0) * (
        _cell(c12, c1 * c2 / n)
        + _cell(c1 - c12, c1 * (n - c2) / n)
        + _cell(c2 - c12, (n - c1) * c2 / n)
        + _cell(n - c1 - c2 + c12, (n - c1) * (n - c2) / n))
    return (t.withColumn("g2", g2)
             .filter(F.col("g2") > F.lit(threshold))
             .select("w1", "w2", F.col("c12").alias("pair_count"), "g2"))
