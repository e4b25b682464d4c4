"""Exact, repeatable train/test splits and cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlab.operators.ranking import hash_rank, kth_smallest

# Hex digits of the hash used to spread fold ranking over buckets (16**3 buckets).
_FOLD_BUCKET_HEX = 3


def ordered_split(df: DataFrame, order_by: str = "article_id", fraction: float = 0.7,
                  out: str = "split") -> DataFrame:
    """Mark the first ``floor(n * fraction)`` rows by ``order_by`` as 'train', the rest 'test'.

    ``order_by`` must be unique and non-null. The cut is computed in double precision
    (90 rows give 62). The boundary id is found with an exact, distributed k-th
    smallest search, so no task ever sees all rows.
    """
    ks = df.agg(F.floor(F.count(F.lit(1)).cast("double") * F.lit(float(fraction))).cast("long").alias("k"))
    ks = ks.filter(F.col("k") >= 1).withColumn("_g", F.lit(0))
    ids = df.select(F.lit(0).alias("_g"), F.col(order_by))
    boundary = kth_smallest(ids, ["_g"], order_by, ks, "k", unique=True).select(order_by).scalar()
    return df.withColumn(out, F.when(F.col(order_by) <= boundary, F.lit("train")).otherwise(F.lit("test")))


def kfold_assign(df: DataFrame, key: str = "article_id", k: int = 5, seed: int = 0,
                 out: str = "fold") -> DataFrame:
    """Shuffled, unstratified, balanced folds: fold sizes differ by at most one.

    Rows are ranked by ``(md5('<seed>:<key>'), key)`` and fold ``(rank - 1) mod k`` is
    assigned, so the first ``n mod k`` folds hold one extra row. The rank is exact; the
    leading hex digits of the hash split the ranking into independent buckets.
    """
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    with_hash = df.withColumn("_h", h)
    bucket = F.conv(F.substring("_h", 1, _FOLD_BUCKET_HEX), 16, 10).cast("int")
    ranked = hash_rank(with_hash, [F.col("_h"), F.col(key)], bucket, "_rank",
                       bucket_count=16 ** _FOLD_BUCKET_HEX)
    return ranked.withColumn(out, F.pmod(F.col("_rank") - 1, F.lit(k)).cast("int")).drop("_h", "_rank")


def split_label_counts(df: DataFrame, split: str = "split", label: str = "label",
                       parts: tuple[str, ...] = ("train", "test")) -> DataFrame:
    """Rows and positive labels per part; every part appears, with zeros when empty."""
    aggs = []
    for i, p in enumerate(parts):
        aggs += [F.count(F.when(F.col(split) == p, True)).alias(f"r{i}"),
                 F.count(F.when((F.col(split) == p) & (F.col(label) == 1), True)).alias(f"p{i}")]
    pairs = ", ".join(f"'{p}', r{i}, p{i}" for i, p in enumerate(parts))
    return (df.agg(*aggs).select(F.expr(f"stack({len(parts)}, {pairs}) as (split, rows, positives)"))
              .select(F.col("split").alias(split), F.col("rows").cast("long"), F.col("positives").cast("long")))
