"""Split, fold and feature jobs: the inputs of the popularity classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlab.operators import features as FE
from textlab.operators import splits as S
from textlab.plans import common
from textlab.session import write_table


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled petitions with their ordered 70/30 split (all labelled columns kept)."""
    return S.ordered_split(common.labeled(spark, data_dir), "article_id", 0.7)


def ordered_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 70% of normal-band petitions by id train, the rest test."""
    return split_rows(spark, data_dir).select("article_id", "split", "label")


def split_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and positive labels in the train and test parts (both rows always present)."""
    return S.split_label_counts(ordered_train_test_split(spark, data_dir))


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(spark, data_dir).filter(F.col("split") == "train")


def training_fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five seeded, shuffled, balanced folds over the training petitions."""
    return S.kfold_assign(training_rows(spark, data_dir).select("article_id"), "article_id", 5, 0)


def fold_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and positive labels per fold."""
    train = training_rows(spark, data_dir).select("article_id", "label")
    folds = S.kfold_assign(train, "article_id", 5, 0)
    return (folds.groupBy("fold")
                 .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("label") == 1, True)).alias("positives"))
                 .select(F.col("fold").cast("int"), F.col("rows").cast("long"), F.col("positives").cast("long")))


def cleaned_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned titles with split and label: ``article_id, clean_title, split, label``."""
    rows = split_rows(spark, data_dir)
    return common.cleaned_titles(spark, data_dir).join(rows.select("article_id", "split", "label"), "article_id")


def prepared_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`cleaned_split` written once as a table, so the vocabulary, the counts and the
    document total of one job all read the same small table instead of recomputing it."""
    return write_table(cleaned_split(spark, data_dir), "cleaned_split")


def analyzer_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature-extractor words of each cleaned title."""
    return FE.analyzer_tokens(common.cleaned_titles(spark, data_dir))


def title_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 1- to 3-grams of each cleaned title's words."""
    return FE.ngrams(common.cleaned_titles(spark, data_dir))


def vocabulary_of(docs: DataFrame, part: str = "train") -> DataFrame:
    return FE.fit_vocabulary(FE.ngrams(docs.filter(F.col("split") == part)))


def n_docs(docs: DataFrame, part: str = "train"):
    return docs.filter(F.col("split") == part).select(F.count(F.lit(1))).scalar()


def counts_of(docs: DataFrame, vocab: DataFrame) -> DataFrame:
    counts = FE.count_terms(FE.ngrams(docs), vocab)
    return (counts.join(docs.select("article_id", "split"), "article_id")
                  .select("article_id", "split", F.col("term_index").cast("int"), F.col("count").cast("long")))


def ngram_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary fitted on training titles only."""
    return vocabulary_of(prepared_docs(spark, data_dir), "train")


def term_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsmoothed IDF of each vocabulary term over the training documents."""
    docs = prepared_docs(spark, data_dir)
    return FE.fit_idf(vocabulary_of(docs), n_docs(docs), smooth=False)


def term_count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary term counts for every split petition (zero counts omitted)."""
    docs = prepared_docs(spark, data_dir)
    return counts_of(docs, vocabulary_of(docs))


def training_term_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total count of each vocabulary term over the training documents."""
    docs = prepared_docs(spark, data_dir)
    vocab = vocabulary_of(docs)
    return FE.term_totals(counts_of(docs, vocab).filter(F.col("split") == "train"), vocab)


def weights_of(docs: DataFrame, smooth: bool = False, sublinear: bool = False, norm: str = "l2") -> DataFrame:
    """TF-IDF weights of every split document with the training vocabulary and IDF."""
    vocab = vocabulary_of(docs)
    idf = FE.fit_idf(vocab, n_docs(docs), smooth=smooth)
    w = FE.tfidf(counts_of(docs, vocab), idf, norm=norm, sublinear_tf=sublinear)
    return w.select("article_id", "split", "term_index", "weight").filter(F.col("weight") != 0)


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-normalised TF-IDF weights with the training vocabulary and IDF."""
    return weights_of(prepared_docs(spark, data_dir))


def tfidf_variant_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed IDF, sublinear TF and L1 normalisation together."""
    return weights_of(prepared_docs(spark, data_dir), smooth=True, sublinear=True, norm="l1")


def test_vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms of the training vocabulary and of one refitted on test titles, with both indexes."""
    docs = prepared_docs(spark, data_dir)
    train = vocabulary_of(docs, "train").select("term", F.col("term_index").alias("train_index"))
    test = vocabulary_of(docs, "test").select("term", F.col("term_index").alias("test_index"))
    return train.join(test, "term", "full_outer").select("term", "train_index", "test_index")


def term_label_log_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each vocabulary term goes with above-mean petitions in training.

    For each term: training documents containing it with label 1 and with label 0, and the
    log odds ratio ``ln((p + 0.5) / (P - p + 0.5)) - ln((q + 0.5) / (Q - q + 0.5))`` where
    ``P``, ``Q`` are the training documents per label (0.5 keeps empty cells finite).
    """
    docs = prepared_docs(spark, data_dir)
    train = docs.filter(F.col("split") == "train")
    vocab = vocabulary_of(docs)
    per_doc = (FE.ngrams(train).select("article_id", "term").distinct()
               .join(F.broadcast(vocab.select("term", "term_index")), "term")
               .join(train.select("article_id", "label"), "article_id"))
    counts = per_doc.groupBy("term_index").agg(
        F.count(F.when(F.col("label") == 1, True)).alias("docs_pos"),
        F.count(F.when(F.col("label") == 0, True)).alias("docs_neg"))
    n_pos = train.select(F.count(F.when(F.col("label") == 1, True))).scalar()
    n_neg = train.select(F.count(F.when(F.col("label") == 0, True))).scalar()
    p, q = F.col("docs_pos").cast("double"), F.col("docs_neg").cast("double")
    lo = F.log((p + 0.5) / (n_pos - p + 0.5)) - F.log((q + 0.5) / (n_neg - q + 0.5))
    return (vocab.select("term_index", "term").join(counts, "term_index")
                 .select("term_index", "term", F.col("docs_pos").cast("long"), F.col("docs_neg").cast("long"),
                         lo.alias("log_odds")))


def monthly_label_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per start month: labelled petitions, above-mean ones, their share, and the split rows.

    The split follows id order, which follows time, so a drifting share means the test
    period is labelled differently from the training period.
    """
    rows = split_rows(spark, data_dir).select(F.trunc("start", "month").alias("month"), "label", "split")
    agg = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("petitions"),
        F.count(F.when(F.col("label") == 1, True)).alias("positives"),
        F.count(F.when(F.col("split") == "train", True)).alias("train_rows"),
        F.count(F.when(F.col("split") == "test", True)).alias("test_rows"))
    return agg.select("month", F.col("petitions").cast("long"), F.col("positives").cast("long"),
                      (F.col("positives") / F.col("petitions")).alias("share"),
                      F.col("train_rows").cast("long"), F.col("test_rows").cast("long"))


def vocabulary_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of the fitted vocabulary and its first ten terms."""
    return FE.list_vocabulary(vocabulary_of(prepared_docs(spark, data_dir)), 10)
