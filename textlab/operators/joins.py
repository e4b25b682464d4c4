"""Equi-joins that stay balanced when a few keys hold a large share of one side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 0.001
SALT_BUCKETS = 32


def hot_keys(big: DataFrame, key: str, hot_share: float = HOT_SHARE) -> DataFrame:
    """Keys holding at least ``hot_share`` of ``big``'s rows: at most ``1 / hot_share`` keys.

    One combining count per key; only the key column is read.
    """
    counts = big.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.select(F.sum("_n")).scalar()
    return counts.filter(F.col("_n") >= total * F.lit(hot_share)).select(key, F.lit(True).alias("_hot"))


def salted_join(big: DataFrame, small: DataFrame, key: str, how: str = "left",
                salt: Column | None = None, salt_buckets: int = SALT_BUCKETS,
                hot_share: float = HOT_SHARE, hot: DataFrame | None = None) -> DataFrame:
    """``big.join(small, key, how)`` with hot keys spread over ``salt_buckets`` slices.

    Rows of ``big`` whose key is hot get a salt from ``salt`` (a well-spread column of
    ``big``, such as a hash of its own id); the matching rows of ``small`` are repeated
    once per salt. Cold keys join unchanged. The hot-key table is bounded by
    ``1 / hot_share`` rows, so it is broadcast; ``small`` must have few rows per key.
    ``how`` is ``inner`` or ``left``. ``hot`` may pass a table from :func:`hot_keys`
    computed once for several joins.
    """
    hot = F.broadcast(hot if hot is not None else hot_keys(big, key, hot_share))
    spread = F.pmod(salt if salt is not None else F.xxhash64(*big.columns), F.lit(salt_buckets))
    b = (big.join(hot, key, "left")
            .withColumn("_salt", F.when(F.col("_hot"), spread).otherwise(F.lit(0)))
            .drop("_hot"))
    s = (small.join(hot, key, "left")
              .withColumn("_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
                                             .otherwise(F.array(F.lit(0)))))
              .drop("_hot"))
    return b.join(s, [key, "_salt"], how).drop("_salt")
