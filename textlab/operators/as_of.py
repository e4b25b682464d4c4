"""Counting events up to given moments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlab.functions.time import MICROS_PER_HOUR


def counts_as_of(events: DataFrame, moments: DataFrame, key: str, event_time: str, moment: str,
                 out: str = "counted") -> DataFrame:
    """``key, moment`` of the distinct ``moments`` with the number of the key's events at or before each.

    Events are counted by hour and the hours added up, so a key with very many events is one short list.
    Only the hour that holds a moment is searched event by event, and every such hour is a join key of its own.
    """
    hour = F.floor(F.col("_at") / MICROS_PER_HOUR).alias("_hour")
    timed = events.select(key, F.unix_micros(event_time).alias("_at")).select("*", hour)
    wanted = moments.select(key, moment, F.unix_micros(moment).alias("_at")).distinct().select("*", hour)
    hourly = timed.groupBy(key, "_hour").agg(F.count(F.lit(1)).alias("_n"))
    asked = wanted.select(key, "_hour", F.lit(0).cast("long").alias("_n")).distinct()
    earlier = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    before = (hourly.unionByName(asked).groupBy(key, "_hour").agg(F.sum("_n").alias("_n"))
                    .select(key, "_hour", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    same_hour = (wanted.withColumnRenamed("_at", "_until").join(timed, [key, "_hour"]).filter("_at <= _until")
                       .groupBy(key, moment).agg(F.count(F.lit(1)).alias("_within")))
    return (wanted.join(before, [key, "_hour"]).join(same_hour, [key, moment], "left")
                  .select(key, moment, (F.col("_before") + F.coalesce("_within", F.lit(0))).alias(out)))
