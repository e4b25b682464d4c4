"""Title text jobs: tokens, stop words, cleaned titles and word-cloud statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlab.operators import posts as P
from textlab.operators import tokens as T
from textlab.operators import collocations as C
from textlab.operators.issues import word_surges
from textlab.operators.ranking import top_k_per_group
from textlab.plans import common


def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace tokens of every normal-band title, lower-cased: ``article_id, pos, token``."""
    return common.title_tokens(spark, data_dir)


def title_tokens_without_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title tokens minus the Korean and English stop words, order and repeats kept."""
    return common.stopfree_tokens(spark, data_dir)


def cleaned_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned title per normal-band petition: stop-free tokens joined by spaces."""
    return common.cleaned_titles(spark, data_dir)


def cloud_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop-free tokens of at most ten characters with no blocklisted fragment."""
    return common.cloud_tokens(spark, data_dir)


def title_word_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 200 commonest word-cloud tokens with weights relative to the commonest."""
    return T.top_words(common.cloud_tokens(spark, data_dir), "token", 200)


def cloud_word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 200 words after the cloud's own normalisation and plural folding."""
    runs = T.cloud_word_runs(common.cloud_tokens(spark, data_dir), common.english_stops(spark, data_dir))
    counts = runs.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return T.rank_words(T.fold_plurals(counts).groupBy("word").agg(F.sum("n").alias("n")), 200)


def title_collocations(spark: SparkSession, data_dir: str, threshold: float = 30.0) -> DataFrame:
    """Adjacent word pairs within titles whose log-likelihood ratio exceeds ``threshold``."""
    runs = T.cloud_word_runs(common.cloud_tokens(spark, data_dir), common.english_stops(spark, data_dir))
    return C.collocations(runs, "article_id", ["pos", "sub"], "word", threshold)


def stopword_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word list: entries, distinct terms, repeats, empty entries, never-matching terms."""
    terms = common.stop_terms(spark, data_dir)
    never = F.col("term").rlike("[ \\t\\n\\x0B\\f\\r]")
    per_term = (terms.groupBy("list_name", "term")
                     .agg(F.count(F.lit(1)).alias("copies")))
    return (per_term.groupBy("list_name")
                    .agg(F.sum("copies").alias("entries"),
                         F.count(F.lit(1)).alias("distinct_terms"),
                         F.sum(F.when(F.col("term") == "", F.col("copies")).otherwise(0)).alias("empty_entries"),
                         F.count(F.when(never, True)).alias("never_matching"))
                    .select("list_name", F.col("entries").cast("long"),
                            F.col("distinct_terms").cast("long"),
                            (F.col("entries") - F.col("distinct_terms")).cast("long").alias("duplicate_entries"),
                            F.col("empty_entries").cast("long"), F.col("never_matching").cast("long")))


def blocklist_removal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per blocklist fragment: candidate token occurrences and distinct words it removes."""
    fragments = T.block_fragments(common.stop_terms(spark, data_dir))
    candidates = T.cloud_candidates(common.stopfree_tokens(spark, data_dir))
    word_counts = candidates.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))
    hits = T.blocked_tokens(candidates, fragments)
    matched = (hits.join(word_counts, "token")
                   .groupBy("fragment")
                   .agg(F.sum("occurrences").alias("tokens_matched"),
                        F.count(F.lit(1)).alias("distinct_words")))
    return (fragments.join(matched, "fragment", "left")
                     .select("fragment",
                             F.coalesce("tokens_matched", F.lit(0)).cast("long").alias("tokens_matched"),
                             F.coalesce("distinct_words", F.lit(0)).cast("long").alias("distinct_words")))


def category_top_words(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ten commonest word-cloud tokens per trimmed category (null is its own group)."""
    docs = common.labeled(spark, data_dir).select("article_id", P.category_key().alias("category"))
    counts = (common.cloud_tokens(spark, data_dir).join(docs, "article_id")
              .groupBy("category", "token").agg(F.count(F.lit(1)).alias("n")))
    ranked = top_k_per_group(counts, ["category"], [F.desc("n"), F.asc("token")], top,
                             salt_col=F.xxhash64("token"))
    return ranked.select("category", "rank", "token", "n")


def monthly_term_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly document frequency of each cloud token and its share of the month's petitions."""
    docs = common.labeled(spark, data_dir).select("article_id", F.trunc("start", "month").alias("month"))
    month_docs = docs.groupBy("month").agg(F.count(F.lit(1)).alias("month_docs"))
    per_doc = common.cloud_tokens(spark, data_dir).select("article_id", "token").distinct()
    docs_per_term = (per_doc.join(docs, "article_id")
                            .groupBy("month", "token").agg(F.count(F.lit(1)).alias("docs")))
    return (docs_per_term.join(month_docs, "month")
                         .select("month", "token", "docs",
                                 (F.col("docs") / F.col("month_docs")).alias("share")))


def issue_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a word suddenly fills the titles of new petitions, to name the issue behind a flood of posts."""
    stops = common.stop_terms(spark, data_dir).filter(F.col("list_name").isin("korean", "english"))
    return word_surges(common.posts_dedup(spark, data_dir), stops.select(F.lower("term").alias("stop")))
