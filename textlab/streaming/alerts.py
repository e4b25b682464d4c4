"""Alerts while votes stream in: each petition that reaches a number of votes is reported once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlab.functions.time import MICROS_PER_DAY, MICROS_PER_MINUTE, utc_midnight_micros
from textlab.operators.ranking import kth_smallest
from textlab.operators.votes import THRESHOLDS, VOTING_DAYS
from textlab.session import write_table
from textlab.streaming.votes import read_vote_stream, run_to_end

ALERTS = "article_id long, threshold long, vote_id long, alerted_at timestamp"
TOTALS = "batch long, article_id long, votes long"  # votes of a petition after a micro-batch
# Who has voted on what, as each attempt at a micro-batch stores it.
VOTERS = "batch long, attempt string, article_id long, voter_key string, first struct<received_at: timestamp, vote_id: long>"
SLICES = 16  # of each petition's events, so that a petition with very many spreads over the tasks


def counted_votes(votes: DataFrame, petitions: DataFrame, voting_days: int = VOTING_DAYS) -> DataFrame:
    """``article_id, voter_key, first``: the first event received of each voter that counts for a petition."""
    slices = F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1)))
    starts = petitions.select("article_id", "start", slices.alias("slice"))
    joined = votes.withColumn("slice", F.pmod(F.xxhash64("vote_id"), F.lit(SLICES)).cast("int")).join(
        starts, ["article_id", "slice"])
    since = F.unix_micros("voted_at") - utc_midnight_micros(F.col("start"))
    valid = joined.filter((since >= 0) & (since < voting_days * MICROS_PER_DAY) & F.col("voter_key").isNotNull())
    return valid.groupBy("article_id", "voter_key").agg(F.min(F.struct("received_at", "vote_id")).alias("first"))


def _stored(spark: SparkSession, store: str, name: str, schema: str) -> DataFrame:
    """A table of the store, which is empty at first."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{store}/{name}")
    return spark.read.schema(schema).parquet(f"{store}/{name}")


def append_alerts(batch: DataFrame, batch_id: int, store: str, thresholds: tuple[int, ...] = THRESHOLDS) -> None:
    """Append the alerts that the :func:`counted_votes` of a micro-batch set off to ``{store}/alerts``.

    Voters whom earlier batches have counted for a petition are left out, and the others are added to
    ``{store}/voters``. A batch that is repeated after a failure finds the alerts it wrote the first time and
    adds only the rest.
    """
    spark, attempt = batch.sparkSession, uuid.uuid4().hex
    before = _stored(spark, store, "totals", TOTALS).filter(F.col("batch") < batch_id)
    counted = _stored(spark, store, "voters", VOTERS).filter(F.col("batch") < batch_id).select("article_id", "voter_key")
    (batch.join(counted, ["article_id", "voter_key"], "left_anti")
          .select(F.lit(batch_id).cast("long").alias("batch"), F.lit(attempt).alias("attempt"), "article_id", "voter_key", "first")
          .write.mode("append").parquet(f"{store}/voters"))
    new = (_stored(spark, store, "voters", VOTERS).filter((F.col("batch") == batch_id) & (F.col("attempt") == attempt))
           .select("article_id", "first"))
    sums = new.groupBy("article_id").agg(F.count(F.lit(1)).alias("added"))
    known = before.groupBy("article_id").agg(F.max("votes").alias("votes_before"))
    totals = write_table(sums.join(known, "article_id", "left")
                             .withColumn("votes_before", F.coalesce("votes_before", F.lit(0))), "vote-totals")
    reached = (totals.withColumn("threshold", F.explode(F.array(*[F.lit(t).cast("long") for t in thresholds])))
                     .filter(F.col("threshold").between(F.col("votes_before") + 1, F.col("votes_before") + F.col("added")))
                     .select("article_id", "threshold", (F.col("threshold") - F.col("votes_before")).alias("k")))
    minute = F.floor(F.unix_micros("first.received_at") / F.lit(MICROS_PER_MINUTE))
    events = kth_smallest(new, ["article_id"], "first", reached.select("article_id", "k"), unique=True, bucket=minute)
    alerts = events.join(reached, ["article_id", "k"]).select(
        "article_id", "threshold", F.col("first.vote_id").alias("vote_id"), F.col("first.received_at").alias("alerted_at"))
    raised = _stored(spark, store, "alerts", ALERTS)
    alerts.join(raised, ["article_id", "threshold"], "left_anti").write.mode("append").parquet(f"{store}/alerts")
    (totals.select(F.lit(batch_id).cast("long").alias("batch"), "article_id",
                   (F.col("votes_before") + F.col("added")).alias("votes"))
           .write.mode("append").parquet(f"{store}/totals"))


def threshold_alerts(spark: SparkSession, source: str, petitions: DataFrame, store: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, thresholds: tuple[int, ...] = THRESHOLDS) -> DataFrame:
    """Process the votes that have arrived and return all alerts: ``article_id, threshold, vote_id, alerted_at``.

    An event counts if its petition is known, it was cast in the voting window and its voter had no
    earlier event that counted there. Late events count when they are received. The event that brings a
    petition to a threshold raises its alert, which is never changed or repeated. Micro-batches must follow
    the order of ``received_at, vote_id``. Who has voted on what is kept in ``store`` beside the alerts.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_alerts(counted_votes(batch, petitions), batch_id, store, thresholds)

    run_to_end(read_vote_stream(spark, source, max_files_per_trigger)
               .writeStream.foreachBatch(write_batch)
               .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return _stored(spark, store, "alerts", ALERTS)
