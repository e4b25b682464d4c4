"""N-gram term features: vocabulary, counts, IDF and TF-IDF weights.

Long forms ``(article_id, term_index, value)`` are computed with joins and group-bys;
the vocabulary is at most ``max_features`` rows, so it is the one side that is
broadcast. :func:`tfidf_vectors` builds the same weights as sparse MLlib vectors for
model training.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlab.functions.text import analyzer_words, ngram_structs

MIN_DF = 2
MAX_FEATURES = 2000


def analyzer_tokens(docs: DataFrame, key: str = "article_id", col: str = "clean_title") -> DataFrame:
    """Lower-cased runs of two or more word characters: ``key, pos, token``."""
    return (docs.select(key, F.posexplode(analyzer_words(F.col(col))).alias("pos", "token"))
                .withColumn("pos", F.col("pos").cast("int")))


def ngrams(docs: DataFrame, key: str = "article_id", col: str = "clean_title",
           n_min: int = 1, n_max: int = 3) -> DataFrame:
    """All n-grams of each document's analyzer tokens: ``key, n, pos, term``."""
    grams = ngram_structs(analyzer_words(F.col(col)), n_min, n_max)
    return docs.select(key, F.explode(grams).alias("g")).select(key, "g.n", "g.pos", "g.term")


def fit_vocabulary(grams: DataFrame, key: str = "article_id", min_df: int = MIN_DF,
                   max_features: int = MAX_FEATURES) -> DataFrame:
    """Terms in at least ``min_df`` documents; the ``max_features`` most frequent.

    Ties on frequency go by term in code-point order; ``term_index`` then numbers the
    kept terms from 0 in code-point order. Returns ``term_index, term, tf, df``.
    """
    per_doc = grams.groupBy("term", key).agg(F.count(F.lit(1)).alias("_c"))
    stats = (per_doc.groupBy("term")
                    .agg(F.sum("_c").cast("long").alias("tf"), F.count(F.lit(1)).cast("long").alias("df"))
                    .filter(F.col("df") >= min_df))
    kept = stats.orderBy(F.desc("tf"), F.asc("term")).limit(max_features)
    # At most ``max_features`` rows remain, so one ordered window over them is cheap.
    w = Window.orderBy("term")
    return kept.select((F.row_number().over(w) - 1).cast("int").alias("term_index"), "term", "tf", "df")


def count_terms(grams: DataFrame, vocab: DataFrame, key: str = "article_id") -> DataFrame:
    """Occurrences of each vocabulary term per document: ``key, term_index, count``."""
    hits = grams.join(F.broadcast(vocab.select("term", "term_index")), "term")
    return hits.groupBy(key, "term_index").agg(F.count(F.lit(1)).alias("count"))


def term_totals(counts: DataFrame, vocab: DataFrame) -> DataFrame:
    """Column sums of a count table, labelled by term: ``term_index, term, total``."""
    totals = counts.groupBy("term_index").agg(F.sum("count").alias("total"))
    return (vocab.select("term_index", "term").join(totals, "term_index", "left")
                 .select("term_index", "term", F.coalesce("total", F.lit(0)).cast("long").alias("total")))


def fit_idf(vocab: DataFrame, n_docs, smooth: bool = False) -> DataFrame:
    """Inverse document frequency per term: ``ln(N / df) + 1``, or smoothed
    ``ln((N + 1) / (df + 1)) + 1``. ``n_docs`` is a number or a scalar column."""
    n = F.lit(n_docs) if isinstance(n_docs, (int, float)) else n_docs
    n = n.cast("double")
    df_ = F.col("df").cast("double")
    idf = F.log((n + 1) / (df_ + 1)) + 1 if smooth else F.log(n / df_) + 1
    return vocab.select("term_index", "term", "df", idf.alias("idf"))


def tfidf(counts: DataFrame, idf: DataFrame, key: str = "article_id", norm: str | None = "l2",
          sublinear_tf: bool = False, use_idf: bool = True) -> DataFrame:
    """Per-document weights ``tf * idf`` normalised per document (L2, L1 or none).

    Documents without vocabulary terms have no rows: they are zero vectors.
    """
    tf = F.lit(1.0) + F.log(F.col("count").cast("double")) if sublinear_tf else F.col("count").cast("double")
    j = counts.join(F.broadcast(idf.select("term_index", "idf")), "term_index")
    raw = tf * F.col("idf") if use_idf else tf
    j = j.withColumn("_raw", raw)
    w = Window.partitionBy(key)
    if norm == "l2":
        weight = F.col("_raw") / F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(w))
    elif norm == "l1":
        weight = F.col("_raw") / F.sum(F.abs(F.col("_raw"))).over(w)
    else:
        weight = F.col("_raw")
    return j.withColumn("weight", weight).drop("_raw", "idf", "count")


def list_vocabulary(vocab: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` terms in index order and the vocabulary's size: ``term_index, term, vocabulary_size``."""
    size = vocab.select(F.count(F.lit(1))).scalar()
    return (vocab.orderBy("term_index").limit(n)
                 .select("term_index", "term", size.alias("vocabulary_size")))


def vocabulary_terms(vocab: DataFrame) -> tuple[list[str], list[float]]:
    """The vocabulary (with IDF when present) in ``term_index`` order, for vector models.

    The table holds at most ``max_features`` rows.
    """
    cols = ["term_index", "term"] + (["idf"] if "idf" in vocab.columns else [])
    rows = vocab.select(*cols).orderBy("term_index").collect()
    if not rows:
        # A term that no title can hold: every vector is zero, and a model predicts the commonest class.
        return ["\x00"], [1.0]
    terms = [r["term"] for r in rows]
    idfs = [float(r["idf"]) for r in rows] if "idf" in cols else [1.0] * len(rows)
    return terms, idfs


def tfidf_vectors(docs: DataFrame, terms: list[str], idfs: list[float], key: str = "article_id",
                  col: str = "clean_title", out: str = "features") -> DataFrame:
    """Sparse L2-normalised TF-IDF vectors over a fixed vocabulary (unknown terms ignored).

    Agrees with :func:`tfidf` in long form; zero vectors stay zero.
    """
    grams = ngram_structs(analyzer_words(F.col(col)), 1, 3)
    with_terms = docs.withColumn("_terms", F.transform(grams, lambda g: g["term"]))
    counts = CountVectorizerModel.from_vocabulary(terms, inputCol="_terms", outputCol="_tf").transform(with_terms)
    scaled = ElementwiseProduct(scalingVec=Vectors.dense(idfs), inputCol="_tf", outputCol="_tfidf").transform(counts)
    normed = Normalizer(p=2.0, inputCol="_tfidf", outputCol=out).transform(scaled)
    return normed.drop("_terms", "_tf", "_tfidf")
