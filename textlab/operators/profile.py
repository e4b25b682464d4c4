"""Profiling aggregates: summary statistics, equal-width histograms and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlab.operators.ranking import kth_smallest

QUARTILES = (("q1", 0.25), ("median", 0.5), ("q3", 0.75))


def summary_stats(values: DataFrame, group_cols: list[str], value_col: str = "value",
                  exact: bool = True) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of non-null values per group.

    A quartile for ``p`` is the smallest value ``v`` with at least ``p * n`` values ``<= v``
    (the ``ceil(p * n)``-th smallest value). With ``exact=True`` it is computed exactly by
    :func:`textlab.operators.ranking.kth_smallest` rather than in one task; otherwise
    ``percentile_approx`` gives values whose rank is within ``n / 10000`` of it.
    """
    g = list(group_cols)
    vals = values.filter(F.col(value_col).isNotNull())
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(value_col).alias("mean"),
            F.stddev_samp(value_col).alias("stddev"), F.min(value_col).alias("min"),
            F.max(value_col).alias("max")]
    if not exact:
        qs = F.percentile_approx(value_col, [p for _, p in QUARTILES], 10_000)
        out = vals.groupBy(*g).agg(*aggs, qs.alias("_q"))
        return out.select(*g, "n", "mean", "stddev", "min",
                          *[F.col("_q")[i].alias(name) for i, (name, _) in enumerate(QUARTILES)], "max")
    basic = vals.groupBy(*g).agg(*aggs)
    ks = basic.select(*g, F.explode(F.array(*[
        F.struct(F.lit(name).alias("q"), F.ceil(F.col("n") * F.lit(p)).cast("long").alias("k"))
        for name, p in QUARTILES])).alias("qk")).select(*g, "qk.q", "qk.k")
    kth = kth_smallest(vals.select(*g, value_col), g, value_col, ks, "k")
    quart = (ks.join(kth, g + ["k"]).groupBy(*g)
               .pivot("q", [name for name, _ in QUARTILES]).agg(F.first(value_col)))
    return basic.join(quart, g, "left")


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Counts in ``bins`` equal-width bins from the smallest to the largest value.

    Bin ``b`` spans ``lo + b * (hi - lo) / bins`` to ``lo + (b + 1) * (hi - lo) / bins``; the
    maximum falls in the last bin. When all values are equal the range is widened by 0.5
    on each side. Every bin appears, empty ones with ``n = 0``; no rows when ``df`` is empty.
    """
    stats = df.agg(F.min(col).cast("double").alias("lo0"), F.max(col).cast("double").alias("hi0"),
                   F.count(col).alias("cnt"))
    bounds = (stats.filter(F.col("cnt") > 0)
                   .select(F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
                           F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi")))
    # ``bounds`` has at most one row; the bin skeleton has exactly ``bins`` rows per such row.
    skeleton = bounds.select("lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    v = F.col(col).cast("double")
    binned = (df.filter(F.col(col).isNotNull())
                .select(F.least(F.floor((v - lo) * F.lit(float(bins)) / (hi - lo)), F.lit(bins - 1))
                         .cast("int").alias("bin"))
                .groupBy("bin").agg(F.count(F.lit(1)).alias("n")))
    return (F.broadcast(skeleton).join(binned, "bin", "left")
              .select(F.col("bin").cast("int"),
                      (F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / F.lit(float(bins))).alias("low"),
                      (F.col("lo") + (F.col("bin") + 1) * (F.col("hi") - F.col("lo")) / F.lit(float(bins))).alias("high"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def approx_percentiles(df: DataFrame, group_cols: list[str], col: str, probs: list[float],
                       accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles per group in one distributed pass.

    ``percentile_approx`` merges bounded sketches map-side; with ``accuracy = 10000`` a
    returned value's rank is within ``n / 10000`` of the exact one.
    """
    agg = df.filter(F.col(col).isNotNull()).groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(col, list(probs), accuracy).alias("_qs"))
    return agg.select(*group_cols, F.posexplode("_qs").alias("_i", col), "n").select(
        *group_cols, F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1).alias("p"),
        "n", col)

