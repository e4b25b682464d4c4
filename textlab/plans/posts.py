"""Jobs over the petition dump: cleaning, labelling, profiling and duplicate reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textlab.functions.text import normalise_whitespace
from textlab.operators import posts as P
from textlab.operators import profile
from textlab.operators.joins import salted_join
from textlab.operators.ranking import top_k_per_group
from textlab.plans import common
from textlab.session import output_path, write_table
from textlab.sources import tables
from textlab.sources.csv_files import read_csv, write_csv

PERCENTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def posts_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dump with exact repeated rows removed, written as a table keyed by article_id."""
    return write_table(common.posts_dedup(spark, data_dir), "posts_deduplicated", key="article_id")


def labeled_petitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal-band petitions (100 < votes <= 200,000) labelled 1 above the band mean."""
    return write_table(common.labeled(spark, data_dir), "labeled_petitions", key="article_id")


def petition_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row report of the dump through the vote band: copies, nulls, drops and kept rows."""
    raw = tables.petition_posts(spark, data_dir)
    rows_in = raw.select(F.count(F.lit(1))).scalar()
    votes = F.col("votes")
    counts = common.posts_dedup(spark, data_dir).agg(
        F.count(F.lit(1)).alias("petitions"),
        F.count(F.when(votes.isNull(), True)).alias("votes_null"),
        F.count(F.when(votes <= P.BAND_LOW, True)).alias("dropped_low"),
        F.count(F.when(votes > P.BAND_HIGH, True)).alias("dropped_high"),
        F.count(F.when((votes > P.BAND_LOW) & (votes <= P.BAND_HIGH), True)).alias("kept"))
    # Rows sharing an article_id are identical copies, so the distinct rows are exactly
    # the deduplicated petitions; no shuffle of whole rows is needed to count them.
    return counts.select(rows_in.cast("long").alias("rows_in"),
                         (rows_in - F.col("petitions")).cast("long").alias("duplicate_rows"),
                         *[F.col(c).cast("long") for c in
                           ["petitions", "votes_null", "dropped_low", "dropped_high", "kept"]])


def petition_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` petitions by id, as stored."""
    return (common.posts_dedup(spark, data_dir)
            .select("article_id", "start", "votes", "answered", "category", "title")
            .orderBy("article_id").limit(n))


def answer_status_petitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Petitions past the answer threshold (answered or pending) and answered ones below it."""
    flagged = P.threshold_flag(common.posts_dedup(spark, data_dir).filter(F.col("votes").isNotNull()))
    status = (F.when(F.col("answer") & (F.col("answered") == 1), "answered")
               .when(F.col("answer"), "pending")
               .otherwise("answered_below"))
    return (flagged.filter(F.col("answer") | (F.col("answered") == 1))
                   .select("article_id", "votes", "answered", status.alias("status"), "end"))


def vote_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles before and after the vote band."""
    cols = ["article_id", "answered", "votes"]

    def long_form(df: DataFrame, stage: str) -> DataFrame:
        pairs = ", ".join(f"'{c}', cast(`{c}` as bigint)" for c in cols)
        return df.select(F.lit(stage).alias("stage"),
                         F.expr(f"stack({len(cols)}, {pairs}) as (column_name, value)"))

    values = long_form(common.posts_dedup(spark, data_dir), "all").unionByName(
        long_form(common.labeled(spark, data_dir), "kept"))
    stats = profile.summary_stats(values, ["stage", "column_name"], "value")
    skeleton = spark.range(1).select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.lit(c).alias("column_name"))
        for s in ("all", "kept") for c in cols])).alias("sc")).select("sc.*")
    return (skeleton.join(stats, ["stage", "column_name"], "left")
                    .select("stage", "column_name",
                            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                            "mean", "stddev",
                            *[F.col(c).cast("long").alias(c) for c in ["min", "q1", "median", "q3", "max"]]))


def vote_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Normal-band petitions in ten equal-width vote bins."""
    return profile.histogram(common.labeled(spark, data_dir), "votes", bins)


def vote_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate vote percentiles per trimmed category."""
    df = common.posts_dedup(spark, data_dir).select(P.category_key().alias("category"), "votes")
    return profile.approx_percentiles(df, ["category"], "votes", PERCENTILES)


def category_vote_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: petitions, vote total, answers, kept rows and the above-mean share."""
    dedup = common.posts_dedup(spark, data_dir).withColumn("category", P.category_key())
    posts_side = dedup.groupBy("category").agg(
        F.count(F.lit(1)).alias("petitions"),
        F.coalesce(F.sum(F.when(F.col("votes") >= 0, F.col("votes"))), F.lit(0)).alias("votes_total"),
        F.count(F.when(F.col("answered") == 1, True)).alias("answered"))
    kept_side = (common.labeled(spark, data_dir).withColumn("category", P.category_key())
                 .groupBy("category").agg(F.count(F.lit(1)).alias("kept"),
                                          F.count(F.when(F.col("label") == 1, True)).alias("above_mean")))
    j = posts_side.join(kept_side, posts_side["category"].eqNullSafe(kept_side["category"]), "left")
    kept = F.coalesce(kept_side["kept"], F.lit(0))
    above = F.coalesce(kept_side["above_mean"], F.lit(0))
    return j.select(posts_side["category"], posts_side["petitions"].cast("long"),
                    posts_side["votes_total"].cast("long"), posts_side["answered"].cast("long"),
                    kept.cast("long").alias("kept"), above.cast("long").alias("above_mean"),
                    F.when(kept > 0, above / kept).alias("above_mean_share"))


def daily_petition_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """New petitions per start date and category with a trailing seven-day average."""
    daily = (common.posts_dedup(spark, data_dir).withColumn("category", P.category_key())
             .groupBy("start", "category").agg(F.count(F.lit(1)).alias("petitions")))
    # One row per category and day: the window runs over a category's days, which the
    # calendar bounds, not over petitions.
    w = Window.partitionBy("category").orderBy(F.unix_date("start")).rangeBetween(-6, 0)
    return daily.select("start", "category", "petitions",
                        (F.sum("petitions").over(w) / F.lit(7.0)).alias("trailing_7d"))


def top_petitions_by_category(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most-voted petitions per trimmed category."""
    df = (common.posts_dedup(spark, data_dir).filter(F.col("votes").isNotNull())
          .select(P.category_key().alias("category"), "article_id", "votes", "title"))
    top = top_k_per_group(df, ["category"], [F.desc("votes"), F.asc("article_id")], k,
                          salt_col=F.xxhash64("article_id"))
    return top.select("category", "rank", "article_id", "votes", "title")


def _normalised_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.posts_dedup(spark, data_dir).select(
        "article_id", "start", "votes",
        normalise_whitespace(F.col("title")).alias("title_norm"),
        normalise_whitespace(F.col("content")).alias("content_norm"))


def duplicate_post_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct petitions repeating the same normalised title and body (flood groups)."""
    posts = _normalised_posts(spark, data_dir).filter(
        F.col("title_norm").isNotNull() & F.col("content_norm").isNotNull())
    keyed = posts.withColumn("_gk", F.sha2(F.concat_ws("\u0001", "title_norm", "content_norm"), 256))
    groups = (keyed.groupBy("_gk", "title_norm", "content_norm")
                   .agg(F.count(F.lit(1)).alias("group_size"), F.min("article_id").alias("group_id"),
                        F.min("start").alias("first_start"))
                   .filter(F.col("group_size") >= 2)
                   .select("_gk", F.col("title_norm").alias("_t"), F.col("content_norm").alias("_c"),
                           "group_size", "group_id", "first_start"))
    # A flood group can hold a large share of all posts: its members are salted over
    # several tasks; comparing both texts after the digest join keeps the match exact.
    joined = salted_join(keyed, groups, "_gk", "inner", salt=F.xxhash64("article_id"))
    return (joined.filter((F.col("title_norm") == F.col("_t")) & (F.col("content_norm") == F.col("_c")))
                  .select("article_id", "group_id", F.col("group_size").cast("long"), "first_start"))


def flood_days(spark: SparkSession, data_dir: str, min_posts: int = 3) -> DataFrame:
    """Days on which one normalised title was posted at least three times."""
    posts = _normalised_posts(spark, data_dir).filter(
        F.col("title_norm").isNotNull() & (F.col("title_norm") != ""))
    return (posts.groupBy("start", "title_norm")
                 .agg(F.count(F.lit(1)).alias("posts"), F.min("article_id").alias("first_article_id"),
                      F.coalesce(F.sum("votes"), F.lit(0)).alias("votes_total"))
                 .filter(F.col("posts") >= min_posts)
                 .select("start", "title_norm", F.col("posts").cast("long"), "first_article_id",
                         F.col("votes_total").cast("long")))


def category_answer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: petitions past the answer threshold, the share answered, and days to the answer."""
    answers = tables.petition_answers(spark, data_dir).withColumnRenamed("article_id", "answered_id")
    posts = common.posts_dedup(spark, data_dir).select("article_id", "start", "votes", "answered",
                                                       P.category_key().alias("category"))
    # A petition has a handful of answers, so the join keeps about one row per petition.
    joined = posts.join(answers, F.col("article_id") == F.col("answered_id"), "left")
    each = joined.groupBy("article_id").agg(
        F.first("category").alias("category"), F.first("votes").alias("votes"),
        (F.first("answered") == 1).alias("flagged"), F.count("answered_id").alias("entries"),
        F.min(F.when(F.col("answered_on") >= F.col("start"), F.datediff("answered_on", "start"))).alias("days"))
    past = F.col("votes") > P.ANSWER_THRESHOLD
    totals = each.groupBy("category").agg(
        F.count(F.when(past, 1)).alias("past_threshold"),
        F.count(F.when(past & (F.col("flagged") | (F.col("entries") > 0)), 1)).alias("answered"),
        F.count("days").alias("dated"), F.median("days").alias("median_days"))
    return totals.select("category", "past_threshold", "answered",
                         F.try_divide("answered", "past_threshold").alias("answer_share"), "dated", "median_days")


def petition_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dump written as CSV and read back with declared types, compared with the table.

    One row per distinct record, with how often the CSV and the table hold it.
    """
    posts = tables.petition_posts(spark, data_dir)
    path = output_path(spark, "tables", "posts_csv")
    write_csv(posts, path)
    copy = read_csv(spark, path, posts.schema)
    both = (copy.withColumns({"csv_rows": F.lit(1), "table_rows": F.lit(0)})
                .unionByName(posts.withColumns({"csv_rows": F.lit(0), "table_rows": F.lit(1)})))
    return both.groupBy(*posts.columns).agg(F.sum("csv_rows").alias("csv_rows"), F.sum("table_rows").alias("table_rows"))
