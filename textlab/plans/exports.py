"""Jobs over the raw CSV export files: ingest, quarantine, merge and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlab.operators import snapshots as SN
from textlab.plans import common
from textlab.session import output_path, write_table
from textlab.sources import csv_exports as CE
from textlab.sources import tables


def checked(spark: SparkSession, data_dir: str) -> DataFrame:
    return CE.checked_records(CE.raw_records(tables.petition_exports(spark, data_dir)))


def ingest(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse all export files once; write valid and quarantined records as tables."""
    path = output_path(spark, "tables", "export_records")
    outcome = F.when(F.col("reason").isNull(), "valid").otherwise("quarantined")
    records = checked(spark, data_dir).withColumn("outcome", outcome)
    records.write.partitionBy("outcome").parquet(path)
    stored = spark.read.schema(records.schema).parquet(path)  # without records there is no file to infer it from
    valid = stored.filter(F.col("outcome") == "valid").select(*CE.RECORD_COLUMNS)
    rejected = stored.filter(F.col("outcome") == "quarantined").select("export_id", "record_no", "reason")
    return valid, rejected


def csv_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed valid records of every export file (malformed ones go to the quarantine)."""
    return ingest(spark, data_dir)[0]


def export_record_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every malformed export record with the first rule it breaks."""
    return ingest(spark, data_dir)[1]


def petition_upsert_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated dump with every petition's latest valid export snapshot merged in."""
    valid, _ = ingest(spark, data_dir)
    return write_table(SN.upsert(common.posts_dedup(spark, data_dir), valid), "petitions_merged",
                       key="article_id")


def petition_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated history of each petition's votes and answer state."""
    valid, _ = ingest(spark, data_dir)
    return write_table(SN.version_history(common.posts_dedup(spark, data_dir), valid), "petition_history",
                       key="article_id")
