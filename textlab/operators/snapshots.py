"""Merging export snapshots into the petition table and dating its history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlab.sources.tables import POST_COLUMNS

_VALUE_COLUMNS = [c for c in POST_COLUMNS if c != "article_id"]
MERGED_COLUMNS = POST_COLUMNS + ["source", "exported_at"]


def latest_records(records: DataFrame) -> DataFrame:
    """The winning record per petition: latest ``exported_at``, then larger ``export_id``,
    then larger ``record_no``.

    A combining ``max`` over a struct led by the ordering keys: one row per petition and
    task crosses the network, however many snapshots a petition has.
    """
    best = records.groupBy("article_id").agg(
        F.max(F.struct("exported_at", "export_id", "record_no", *_VALUE_COLUMNS)).alias("_w"))
    return best.select("article_id", *[F.col(f"_w.{c}").alias(c) for c in _VALUE_COLUMNS],
                       F.col("_w.exported_at").alias("exported_at"))


def upsert(posts: DataFrame, records: DataFrame) -> DataFrame:
    """Each petition with its latest export snapshot, or its dump row when it has none.

    A winner replaces all columns of an existing petition or inserts a new one. The
    result depends only on the set of records, so re-applying files in any order
    changes nothing.
    """
    win = latest_records(records).withColumn("_hit", F.lit(True))
    dump = posts.select(*POST_COLUMNS)
    j = dump.alias("d").join(win.alias("w"), "article_id", "full_outer")
    hit = F.col("w._hit").isNotNull()
    return j.select("article_id",
                    *[F.when(hit, F.col(f"w.{c}")).otherwise(F.col(f"d.{c}")).alias(c) for c in _VALUE_COLUMNS],
                    F.when(hit, F.lit("export")).otherwise(F.lit("posts")).alias("source"),
                    F.col("w.exported_at").alias("exported_at"))


def version_history(posts: DataFrame, records: DataFrame) -> DataFrame:
    """Dated versions of each petition's ``(votes, answered)``.

    Versions are the dump row (undated, first) and each snapshot in
    ``(exported_at, export_id, record_no)`` order; a version equal to the previous one
    is dropped. Each petition's versions are bounded by the number of export files.
    """
    dump = posts.select("article_id", F.lit(None).cast("timestamp").alias("valid_from"),
                        F.lit(-1).cast("long").alias("_eid"), F.lit(-1).alias("_rno"), "votes", "answered")
    snaps = records.select("article_id", F.col("exported_at").alias("valid_from"),
                           F.col("export_id").alias("_eid"), F.col("record_no").alias("_rno"), "votes", "answered")
    v = dump.unionByName(snaps)
    w = Window.partitionBy("article_id").orderBy(F.asc_nulls_first("valid_from"), "_eid", "_rno")
    same = (F.lag("votes").over(w).eqNullSafe(F.col("votes"))
            & F.lag("answered").over(w).eqNullSafe(F.col("answered"))
            & (F.row_number().over(w) > 1))
    kept = v.withColumn("_same", same).filter(~F.col("_same"))
    return (kept.withColumn("version_no", F.row_number().over(w).cast("int"))
                .withColumn("valid_to", F.lead("valid_from").over(w))
                .withColumn("is_current", F.lead("version_no").over(w).isNull())
                .select("article_id", "version_no", "valid_from", "valid_to", "votes", "answered", "is_current"))


_NO_TIME = -(2 ** 62)


def _ranked(df: DataFrame, ts: str, eid: str, rno: str) -> DataFrame:
    key = F.struct(F.coalesce(F.unix_micros(ts), F.lit(_NO_TIME)).alias("t"),
                   F.coalesce(F.col(eid), F.lit(-1)).alias("e"), F.coalesce(F.col(rno), F.lit(-1)).alias("r"))
    return df.select("article_id", F.struct(key.alias("k"), *[F.col(c) for c in _VALUE_COLUMNS + ["source", ts, eid, rno]])
                     .alias("_c"))


def start_merged(posts: DataFrame) -> DataFrame:
    """The petition table before any export: the dump, with empty winner keys."""
    return posts.select(*POST_COLUMNS, F.lit("posts").alias("source"),
                        F.lit(None).cast("timestamp").alias("exported_at"),
                        F.lit(None).cast("long").alias("export_id"), F.lit(None).cast("int").alias("record_no"))


def merge_batch(current: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert one batch of records into a merged table that keeps its winners' keys.

    The winner of a petition is the largest ``(exported_at, export_id, record_no)``; the
    dump ranks below every export. A maximum does not depend on the order batches
    arrive in, so merging batch by batch equals :func:`upsert` over all records.
    """
    batch = records.select(*POST_COLUMNS, F.lit("export").alias("source"), "exported_at", "export_id", "record_no")
    both = _ranked(current, "exported_at", "export_id", "record_no").unionByName(
        _ranked(batch, "exported_at", "export_id", "record_no"))
    best = both.groupBy("article_id").agg(F.max("_c").alias("_c"))
    return best.select("article_id", *[F.col(f"_c.{c}").alias(c) for c in _VALUE_COLUMNS],
                       F.col("_c.source").alias("source"), F.col("_c.exported_at").alias("exported_at"),
                       F.col("_c.export_id").alias("export_id"), F.col("_c.record_no").alias("record_no"))
