"""Streaming jobs over the vote log: exactly-once storage, hourly windows, valid tallies."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlab.functions.time import MICROS_PER_DAY, utc_midnight_micros
from textlab.operators.joins import salted_join
from textlab.operators.votes import VOTING_DAYS
from textlab.session import write_table

VOTE_SCHEMA = T.StructType([
    T.StructField("vote_id", T.LongType()),
    T.StructField("article_id", T.LongType()),
    T.StructField("voter_key", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("voted_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

# The earliest eligible event of each voter on a petition, as each micro-batch stores it.
FIRSTS_SCHEMA = "article_id long, voter_key string, first struct<voted_at: timestamp, vote_id: long>"


def read_vote_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The vote log as a stream of Parquet files arriving below ``source``."""
    reader = spark.readStream.schema(VOTE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def store_votes_once(spark: SparkSession, source: str, output: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, disorder: str = "1 hour") -> DataFrame:
    """Append every distinct ``vote_id`` exactly once to a Parquet table at ``output``.

    Repeated deliveries are dropped by keyed streaming state, which lives in the
    checkpoint with the source progress; the file sink's commit log makes the output
    exactly-once across restarts. Processes what has arrived, then returns the table.

    Repeats carry the same ``received_at``, and the log arrives in that order, give or take
    ``disorder``. So the state only holds events received that short a time before the newest.
    """
    stream = read_vote_stream(spark, source, max_files_per_trigger)
    q = (stream.withWatermark("received_at", disorder).dropDuplicates(["vote_id", "received_at"])
               .writeStream.format("parquet").option("path", output)
               .option("checkpointLocation", checkpoint).outputMode("append")
               .trigger(availableNow=True).start())
    run_to_end(q)
    return spark.read.schema(VOTE_SCHEMA).parquet(output)


def hourly_windows(spark: SparkSession, source: str, output: str, checkpoint: str,
                   lateness: str = "2 hours", max_files_per_trigger: int | None = None) -> DataFrame:
    """Votes per petition per UTC clock hour of ``voted_at``, each window appended once final.

    The watermark trails the largest event time seen by ``lateness``; events older than
    it are dropped and windows behind it are emitted and their state released.
    """
    # Events exactly at the watermark are dropped too, hence the extra millisecond.
    stream = (read_vote_stream(spark, source, max_files_per_trigger)
              .withWatermark("voted_at", f"{lateness} 1 millisecond"))
    counts = (stream.dropDuplicates(["vote_id", "voted_at"])
                    .groupBy("article_id", F.window("voted_at", "1 hour").alias("w"))
                    .agg(F.count(F.lit(1)).alias("votes"))
                    .select("article_id", F.col("w.start").alias("window_start"), "votes"))
    q = (counts.writeStream.format("parquet").option("path", output)
               .option("checkpointLocation", checkpoint).outputMode("append")
               .trigger(availableNow=True).start())
    run_to_end(q)
    return spark.read.schema(counts.schema).parquet(output)


def _eligible(batch: DataFrame, petitions: DataFrame, voting_days: int) -> DataFrame:
    """Events on a known petition, inside its voting window, with a voter."""
    # One petition may hold a large share of a batch.
    j = salted_join(batch, petitions.select("article_id", "start"), "article_id", "inner", salt=F.xxhash64("vote_id"))
    t = F.unix_micros("voted_at")
    open_at = utc_midnight_micros(F.col("start"))
    return j.filter((t >= open_at) & (t < open_at + F.lit(voting_days * MICROS_PER_DAY))
                    & F.col("voter_key").isNotNull())


def tally_valid_votes(spark: SparkSession, source: str, petitions: DataFrame, store: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, voting_days: int = VOTING_DAYS) -> DataFrame:
    """Valid votes per petition, maintained from the vote stream.

    A voter's valid vote on a petition is their earliest eligible event there. Each
    micro-batch stores, per (petition, voter), the earliest eligible event it saw, in a
    new folder per batch attempt; a minimum does not care about arrival order, repeats
    or replays, so late events still count and a retried batch changes nothing. The
    tally is the per-petition summary of those minima, written as a table after each run.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        firsts = (_eligible(batch, petitions, voting_days)
                  .groupBy("article_id", "voter_key")
                  .agg(F.min(F.struct("voted_at", "vote_id")).alias("first")))
        firsts.write.parquet(f"{store}/firsts/batch={batch_id}/attempt={uuid.uuid4().hex}")

    q = (read_vote_stream(spark, source, max_files_per_trigger)
         .writeStream.foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(q)
    return write_table(tally_from_store(spark, store), "vote-tally")


def tally_from_store(spark: SparkSession, store: str) -> DataFrame:
    firsts = spark.read.schema(FIRSTS_SCHEMA).parquet(f"{store}/firsts")
    per_voter = firsts.groupBy("article_id", "voter_key").agg(F.min("first").alias("first"))
    return per_voter.groupBy("article_id").agg(
        F.count(F.lit(1)).alias("valid_votes"),
        F.min("first.voted_at").alias("first_vote_at"),
        F.max("first.voted_at").alias("last_vote_at"))
