"""Different voters in any range of days, from one small sketch per day instead of the vote log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlab.functions.time import utc_date

LOG_REGISTERS = 12  # registers of a sketch as a power of two: a standard error of 1.3% in 4 KB


def daily_voter_sketches(votes: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``day, voters``: a HyperLogLog sketch of the voters of each UTC day.

    With ``known``, an earlier result, ``votes`` need only hold the events that have come in since.
    Repeated events change nothing, so overlaps do no harm.
    """
    cast = votes.filter(F.col("voter_key").isNotNull() & F.col("voted_at").isNotNull())
    new = (cast.groupBy(utc_date(F.col("voted_at")).alias("day"))
               .agg(F.hll_sketch_agg("voter_key", LOG_REGISTERS).alias("voters")))
    return new if known is None else _union(known.select("day", "voters").unionByName(new))


def _union(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("day").agg(F.hll_union_agg("voters").alias("voters"))


def _carried_forward(sketches: DataFrame, days: int, step: int = 1) -> DataFrame:
    """Each day's sketch united with those of ``days - 1`` earlier days, ``step`` days apart."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit((days - 1) * step), F.lit(step)))
    moved = sketches.select("voters", "day", ahead.alias("ahead"))
    return _union(moved.select(F.date_add("day", F.col("ahead")).alias("day"), "voters"))


def active_voters(sketches: DataFrame) -> DataFrame:
    """``day, voters_1d, voters_7d, voters_28d`` up to the last day with votes.

    Days without votes of their own are included while any of the 28 days up to them has some.
    """
    week = _carried_forward(sketches, 7)
    month = _carried_forward(week, 4, 7)  # four weeks in a row
    counts = [table.select("day", F.hll_sketch_estimate("voters").alias(name))
              for table, name in ((month, "voters_28d"), (week, "voters_7d"), (sketches, "voters_1d"))]
    joined = counts[0].join(counts[1], "day", "left").join(counts[2], "day", "left")
    last = sketches.select(F.max("day")).scalar()
    return joined.filter(F.col("day") <= last).select(
        "day", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("voters_1d", "voters_7d", "voters_28d")])
