"""Jobs over the vote event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlab.operators import votes as V
from textlab.operators.active_voters import active_voters as voters_by_day
from textlab.operators.active_voters import daily_voter_sketches
from textlab.operators.as_of import counts_as_of
from textlab.operators.vote_pace import pace_changes
from textlab.operators.voter_groups import voter_groups
from textlab.plans import common, exports
from textlab.session import output_path, write_table
from textlab.sources import tables


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.dedup_events(tables.petition_votes(spark, data_dir))


def validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.validate_events(events(spark, data_dir), common.posts_dedup(spark, data_dir),
                             raw_events=tables.petition_votes(spark, data_dir))


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return validated(spark, data_dir).filter(F.col("status") == "valid")


def vote_event_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every vote event; valid and quarantined events are written as two tables."""
    path = output_path(spark, "tables", "vote_event_validation")
    checked = validated(spark, data_dir).select(
        "vote_id", "article_id", "voter_key", "channel", "voted_at", "received_at", "status",
        F.when(F.col("status") == "valid", "valid").otherwise("quarantined").alias("outcome"))
    checked.write.partitionBy("outcome").parquet(path)
    stored = spark.read.schema(checked.schema).parquet(path)
    return stored.select("vote_id", "article_id", "voted_at", "status")


def vote_tally_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid votes per petition with first and last vote times."""
    return V.tally(valid_events(spark, data_dir))


def reported_vs_counted_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each petition's displayed votes against its valid event count."""
    t = V.tally(valid_events(spark, data_dir)).select("article_id", "valid_votes")
    p = common.posts_dedup(spark, data_dir).select("article_id", F.col("votes").alias("reported"))
    counted = F.coalesce(F.col("valid_votes"), F.lit(0)).cast("long")
    return (p.join(t, "article_id", "left")
             .select("article_id", "reported", counted.alias("counted"),
                     (F.col("reported") - counted).alias("difference")))


def first_day_vote_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each petition's valid votes cast in its first 24 hours."""
    return V.first_day_share(valid_events(spark, data_dir))


def threshold_crossing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each petition's valid count first reached 100, 1,000, 10,000, 100,000 and 200,000."""
    return V.threshold_crossings(valid_events(spark, data_dir))


def repeat_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voters with more than one event on the same petition."""
    return V.repeat_voters(events(spark, data_dir))


def vote_burst_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of at least 50 votes with gaps under ten minutes."""
    return V.burst_sessions(events(spark, data_dir))


def channel_daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily votes per normalised channel and their share of the day."""
    return V.channel_daily_share(events(spark, data_dir))


def approx_distinct_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct voters per petition and day."""
    return V.approx_distinct_voters(tables.petition_votes(spark, data_dir))


def heavy_hitter_petitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Petitions with at least 1% of all delivered vote events."""
    return V.heavy_hitters(tables.petition_votes(spark, data_dir))


def voter_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per voter: events, petitions voted on, active days and channels used."""
    return V.voter_activity(events(spark, data_dir))


def coordinated_voter_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of voters who voted on nearly the same petitions, at least three each: a sign of coordination."""
    return voter_groups(tables.petition_votes(spark, data_dir))


def vote_pace_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each petition's 30 days divided into stretches of steady voting, to date what changed its pace."""
    return pace_changes(valid_events(spark, data_dir))


def vote_counts_at_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes reported in each valid export record against the valid votes received by then."""
    records = exports.csv_export_ingest(spark, data_dir).select(
        "export_id", "record_no", "article_id", "exported_at", F.col("votes").alias("reported"))
    received = write_table(valid_events(spark, data_dir).select("article_id", "received_at"), "valid_votes")
    counted = counts_as_of(received, records, "article_id", "received_at", "exported_at")
    return records.join(counted, ["article_id", "exported_at"], "left").select(
        "export_id", "record_no", "article_id", "exported_at", "reported", "counted",
        (F.col("reported") - F.col("counted")).alias("difference"))


def active_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different voters on each day and in the 7 and 28 days up to it, from one stored sketch per day."""
    sketches = write_table(daily_voter_sketches(tables.petition_votes(spark, data_dir)), "daily_voters")
    return voters_by_day(sketches)
