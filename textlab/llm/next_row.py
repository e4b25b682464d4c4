"""Pairing every row with the one that follows it in the order of a key, without one task seeing all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS = 2000  # wanted in a range
RANGES, PARTS = 256, 64  # at most this many ranges of equal size, and even parts of each


def _range_number(rows: DataFrame, key: str) -> Column:
    """A number that never falls as the key grows; few rows share one unless they share the key."""
    count = rows.count()
    ranges = min(RANGES, count // ROWS + 1)
    parts = min(PARTS, count // (ranges * ROWS) + 1)
    shares = [i / ranges for i in range(ranges + 1)]
    bounds = sorted(set(rows.select(F.col(key).cast("double").alias("key")).approxQuantile("key", shares, 0.25 / ranges)))
    value = F.col(key).cast("double")
    if len(bounds) < 2:
        return F.when(value.isNull(), -1).otherwise(0)
    limits = F.array(*map(F.lit, bounds))
    at = F.size(F.filter(limits, lambda b: b <= value)) - 1
    at = F.greatest(F.lit(0), F.least(at, F.lit(len(bounds) - 2)))
    low, high = F.get(limits, at), F.get(limits, at + 1)
    part = F.greatest(F.lit(0), F.least(F.floor((value - low) / (high - low) * parts), F.lit(parts - 1)))
    return F.when(value.isNull(), -1).otherwise(at * parts + part).cast("int")


def with_next_row(rows: DataFrame, key: str, carried: dict[str, Column], ties: list[str]) -> DataFrame:
    """``rows`` with the ``carried`` columns, and in ``next`` a struct of those of the following row.

    Rows follow each other by falling ``key``, nulls last, and by ``ties`` where keys are equal; the
    last is followed by the first, and a single row by itself. The rows are cut into ranges of the key.
    The first row of a range also visits the range before it, so only neighbours in a range have to
    meet. There are at most ``RANGES * PARTS`` ranges, so the table of their first keys is broadcast.
    """
    ranged = rows.withColumn("_range", _range_number(rows, key))
    ascending = Window.orderBy("_range")
    tops = (ranged.groupBy("_range").agg(F.max(key).alias("_top"))
                  .select("_range", "_top", F.lead("_range").over(ascending).alias("_above"),
                          F.first("_range").over(ascending).alias("_lowest")))
    home, visit = (F.struct(at.alias("at"), F.lit(guest).alias("guest"))
                   for at, guest in ((F.col("_range"), False), (F.coalesce("_above", "_lowest"), True)))
    stays = F.when(F.col(key).eqNullSafe(F.col("_top")), F.array(home, visit)).otherwise(F.array(home))
    placed = (ranged.join(F.broadcast(tops), "_range").withColumn("_place", F.explode(stays))
                    .select(*rows.columns, F.col("_place.at").alias("_at"), F.col("_place.guest").alias("_guest"))
                    .repartition("_at").withColumns(carried))
    order = Window.partitionBy("_at").orderBy("_guest", F.col(key).desc_nulls_last(), *ties)
    # Led one by one, as a struct of them would be sorted along with the columns themselves.
    return (placed.withColumn("next", F.struct(*(F.lead(c).over(order).alias(c) for c in carried)))
                  .filter(~F.col("_guest")).drop("_at", "_guest"))
