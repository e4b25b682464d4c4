"""Exact order statistics, ranks and per-group top-k without a single-task sort.

A global ``row_number`` or an exact percentile gathers every row in one task. These
helpers keep the work spread out:

* values are first combined into ``(group, value, weight)``, so a value held by a
  third of all rows is one row;
* coarse buckets come from approximate quantiles (or from a uniform hash), which only
  decide where the work is split, never the answer;
* bucket totals are small, so their prefix sums are cheap, and only the bucket that
  holds a wanted rank is sorted.

The answers are exact whatever the bucket boundaries are.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 512


def _bucketize(df: DataFrame, value_col: str, buckets: int, out: str = "_bucket") -> DataFrame:
    """Add a bucket number that is monotone in ``value_col``."""
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.select(F.col(value_col).cast("double").alias("_v")).approxQuantile(
        "_v", probs, 1.0 / (4 * buckets)) if buckets > 1 else []
    splits = [float("-inf")] + sorted(set(b for b in bounds if b is not None)) + [float("inf")]
    tmp = df.withColumn("_vd", F.col(value_col).cast("double"))
    return (Bucketizer(splits=splits, inputCol="_vd", outputCol=out, handleInvalid="keep")
            .transform(tmp).drop("_vd"))


def kth_smallest(values: DataFrame, group_cols: list[str], value_col: str, ks: DataFrame,
                 k_col: str = "k", weight_col: str | None = None,
                 buckets: int = DEFAULT_BUCKETS, unique: bool = False,
                 bucket: Column | None = None) -> DataFrame:
    """The k-th smallest value (1-based, counting repeats) of each group for each wanted k.

    ``values`` holds ``group_cols`` and ``value_col`` (optionally a weight column); ``ks``
    holds ``group_cols`` and ``k_col``. Returns ``group_cols, k_col, value_col``; a k larger
    than the group size gives no row. With ``unique=True`` (values known distinct within a
    group) the combining of repeated values is skipped. ``bucket`` may supply the bucket
    number directly: any integer expression of the value that never decreases as the
    value grows (for times, the minute); then no quantile pass is needed.
    """
    g = list(group_cols)
    w = F.col(weight_col) if weight_col else F.lit(1)
    if unique:
        counted = values.select(*g, value_col, w.cast("long").alias("_w"))
    else:
        counted = values.groupBy(*g, value_col).agg(F.sum(w).cast("long").alias("_w"))
    if bucket is None:
        bucketed = _bucketize(counted, value_col, buckets)
    else:
        bucketed = counted.withColumn("_bucket", bucket)
    totals = bucketed.groupBy(*g, "_bucket").agg(F.sum("_w").alias("_bw"))
    wb = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefix = totals.withColumn("_incl", F.sum("_bw").over(wb)).withColumn("_before", F.col("_incl") - F.col("_bw"))
    targets = (ks.join(prefix, g)
                 .filter((F.col("_before") < F.col(k_col)) & (F.col(k_col) <= F.col("_incl")))
                 .select(*g, k_col, "_bucket", "_before"))
    cells = bucketed.join(targets, g + ["_bucket"])
    wc = (Window.partitionBy(*g, k_col, "_bucket").orderBy(value_col)
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    run = cells.withColumn("_run", F.col("_before") + F.sum("_w").over(wc))
    return (run.filter((F.col("_run") - F.col("_w") < F.col(k_col)) & (F.col(k_col) <= F.col("_run")))
               .select(*g, k_col, value_col))


def hash_rank(df: DataFrame, order_cols: list[Column], bucket: Column, out: str = "rank",
              bucket_count: int | None = None) -> DataFrame:
    """Exact 1-based rank of every row in the order ``order_cols``.

    ``bucket`` must be an integer expression that never decreases along that order
    (for example a prefix of a uniform hash that leads the order). Each bucket is
    sorted on its own and offset by the sizes of all earlier buckets.
    """
    b = df.withColumn("_bucket", bucket)
    sizes = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # One row per bucket: the prefix sum is a small window over the bucket table.
    wb = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.withColumn("_offset", F.sum("_size").over(wb) - F.col("_size")).select("_bucket", "_offset")
    if bucket_count is not None:
        offsets = F.broadcast(offsets)
    wr = Window.partitionBy("_bucket").orderBy(*order_cols)
    return (b.join(offsets, "_bucket")
             .withColumn(out, F.col("_offset") + F.row_number().over(wr))
             .drop("_bucket", "_offset"))


def top_k_per_group(df: DataFrame, group_cols: list[str], order_cols: list[Column], k: int,
                    rank_col: str = "rank", salt_col: Column | None = None,
                    salt_buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group in ``order_cols`` order, with their 1-based rank.

    Each group is first cut down to its top ``k`` inside ``salt_buckets`` hash slices, so a
    group holding a third of all rows is spread over many tasks; the final ranking sees at
    most ``k * salt_buckets`` rows per group. ``order_cols`` must be a total order.
    """
    salt = salt_col if salt_col is not None else F.lit(0)
    sliced = df.withColumn("_salt", F.pmod(salt, F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols)
    local = sliced.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (local.withColumn(rank_col, F.row_number().over(w2).cast("int"))
                 .filter(F.col(rank_col) <= k))
