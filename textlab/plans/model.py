"""The popularity classifier: fit on training titles, predict test and new petitions.

Fitted state — the vocabulary with its IDF and the forest — is written below the
shared folder, keyed by the input folder and the settings, and read back by the
scoring job.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlab.operators import features as FE
from textlab.operators import model as M
from textlab.operators import snapshots as SN
from textlab.operators.calibration import calibrate, fit_calibration, held_out_scores, squared_errors
from textlab.operators.explanations import explain_scores
from textlab.operators.splits import kfold_assign
from textlab.plans import common
from textlab.plans.exports import ingest
from textlab.plans.features import prepared_docs
from textlab.session import shared_dir, write_table
from textlab.sources import tables


def model_home(spark: SparkSession, data_dir: str) -> str:
    """Folder of all fitted popularity models for this input and these settings."""
    key = f"{data_dir.rstrip('/')}|{M.NUM_TREES}|{M.MAX_DEPTH}|{M.SEED}|{FE.MIN_DF}|{FE.MAX_FEATURES}"
    return f"{shared_dir(spark)}/textlab/models/popularity-{hashlib.sha1(key.encode()).hexdigest()[:16]}"


def fit_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Vocabulary with IDF fitted on training titles, and TF-IDF vectors of every split row.

    Both are written as tables; the vectors table is what every forest fit reads.
    """
    docs = prepared_docs(spark, data_dir)
    train = docs.filter(F.col("split") == "train")
    vocab = FE.fit_vocabulary(FE.ngrams(train))
    n_train = train.select(F.count(F.lit(1))).scalar()
    vocab_idf = write_table(FE.fit_idf(vocab, n_train).join(vocab.select("term_index", "tf"), "term_index"),
                            "vocabulary_idf")
    terms, idfs = FE.vocabulary_terms(vocab_idf)
    vectors = FE.tfidf_vectors(docs, terms, idfs).select("article_id", "split", "label", "features")
    return vocab_idf, write_table(vectors, "tfidf_vectors")


def train_and_persist(spark: SparkSession, data_dir: str):
    """Fit features and the forest on the training rows; persist both in a new version folder.

    Versions are never overwritten: each fit gets its own folder and one appended row in
    the model registry, whose newest row names the current model.
    """
    vocab_idf, vectors = fit_features(spark, data_dir)
    model = M.forest_fit(vectors.filter(F.col("split") == "train"))
    home = model_home(spark, data_dir)
    version = f"{home}/v-{uuid.uuid4().hex}"
    model.write().save(f"{version}/forest")
    vocab_idf.write.parquet(f"{version}/vocabulary")
    (spark.range(1).select(F.lit(version).alias("path"), F.current_timestamp().alias("saved_at"))
          .write.mode("append").parquet(f"{home}/registry"))
    return model, spark.read.parquet(f"{version}/vocabulary"), vectors


def load_persisted(spark: SparkSession, data_dir: str):
    """The newest persisted forest and vocabulary for this input, fitting them when absent."""
    home = model_home(spark, data_dir)
    try:
        newest = (spark.read.parquet(f"{home}/registry")
                  .orderBy(F.desc("saved_at"), F.desc("path")).select("path").first())
    except AnalysisException:
        newest = None
    if newest is None:
        model, vocab, _ = train_and_persist(spark, data_dir)
        return model, vocab
    return (RandomForestClassificationModel.load(f"{newest.path}/forest"),
            spark.read.parquet(f"{newest.path}/vocabulary"))


def popularity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest on training titles and predict every test petition.

    Writes the predictions, and a one-row hold-out report with right and wrong counts.
    """
    model, _, vectors = train_and_persist(spark, data_dir)
    test = vectors.filter(F.col("split") == "test")
    preds = M.predict(model, test).select("article_id", "label", "prediction",
                                          (F.col("prediction") == F.col("label")).alias("correct"))
    stored = write_table(preds, "popularity_predictions")
    write_table(stored.agg(F.count(F.when(F.col("correct"), True)).alias("right"),
                           F.count(F.when(~F.col("correct"), True)).alias("wrong"),
                           (F.avg(F.col("correct").cast("double"))).alias("accuracy")), "popularity_holdout")
    return stored


def forest_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold accuracy of a fresh forest per fold on the training TF-IDF vectors."""
    _, vectors = fit_features(spark, data_dir)
    train = kfold_assign(vectors.filter(F.col("split") == "train"), "article_id", 5, 0)
    train = write_table(train, "cv_training_rows")
    return M.cross_validate(train, "fold", 5)


def calibrated_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test petition's probability of exceeding the mean votes, fitted to scores of held-out training rows.

    Writes the mean squared error of the forest's scores and of the probabilities as a one-row table.
    """
    model, _, vectors = train_and_persist(spark, data_dir)
    train = write_table(kfold_assign(vectors.filter(F.col("split") == "train"), "article_id", 5, 0), "cv_training_rows")
    calibration = fit_calibration(write_table(held_out_scores(train), "held_out_scores"))
    scores = M.predict(model, vectors.filter(F.col("split") == "test")).select(
        "article_id", "label", F.col("probability").alias("score"))
    stored = write_table(calibrate(scores, calibration), "calibrated_popularity")
    write_table(squared_errors(stored), "popularity_calibration")
    return stored


def prediction_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which title words raised or lowered the forest's score of each test petition, and by how much.

    The row with index -1 and no term holds the effect of all vocabulary terms that the title lacks.
    """
    model, vocab, vectors = train_and_persist(spark, data_dir)
    scored = M.predict(model, vectors.filter(F.col("split") == "test")).withColumnRenamed("probability", "score")
    # At most ``max_features`` terms.
    return explain_scores(model, scored).join(F.broadcast(vocab.select("term_index", "term")), "term_index", "left").select(
        "article_id", "term_index", "term", "contribution", "base", "score")


def forest_term_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean impurity-decrease importance of every vocabulary term in the forest."""
    model, vocab, _ = train_and_persist(spark, data_dir)
    imp = model.featureImportances.toArray().tolist()
    # One value per vocabulary term, at most ``max_features`` of them.
    weights = spark.createDataFrame([(i, float(v)) for i, v in enumerate(imp)], "term_index int, importance double")
    return (vocab.select("term_index", "term").join(weights, "term_index", "left")
                 .select("term_index", "term", F.coalesce("importance", F.lit(0.0)).alias("importance")))


def score_new_petitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score petitions seen only in export files with the persisted vocabulary and forest."""
    model, vocab = load_persisted(spark, data_dir)
    valid, _ = ingest(spark, data_dir)
    merged = SN.upsert(common.posts_dedup(spark, data_dir), valid)
    known = tables.petition_posts(spark, data_dir).select("article_id").distinct()
    new = merged.join(known, "article_id", "left_anti").select("article_id", "title")
    cleaned = common.cleaned_titles(spark, data_dir, new)
    terms, idfs = FE.vocabulary_terms(vocab)
    scored = M.predict(model, FE.tfidf_vectors(cleaned, terms, idfs))
    return write_table(scored.select("article_id", "prediction", "probability"), "new_petition_scores")
