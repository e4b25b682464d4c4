"""Title tokenisation, stop-word removal and the word-cloud token filters.

Tokens are kept in long form ``(article_id, pos, token)``. Removal is a hash anti-join
against the word list, which keeps order and repeats and scales with the list; Spark
plans the list side as a broadcast when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlab.functions.text import cloud_words, whitespace_tokens

MAX_CLOUD_TOKEN_LENGTH = 10


def tokenize(df: DataFrame, key: str = "article_id", col: str = "title") -> DataFrame:
    """One row per whitespace token of ``col``: ``key, pos (0-based), token``."""
    return (df.select(F.col(key), F.posexplode(whitespace_tokens(F.col(col))).alias("pos", "token"))
              .withColumn("pos", F.col("pos").cast("int")))


def stop_set(stop_terms: DataFrame, lists: tuple[str, ...] = ("korean", "english"),
             dotted_lists: tuple[str, ...] = ("korean",)) -> DataFrame:
    """Lower-cased stop words: every term of ``lists`` plus each ``dotted_lists`` term + '.'."""
    plain = stop_terms.filter(F.col("list_name").isin(*lists)).select(F.lower("term").alias("stop"))
    dotted = (stop_terms.filter(F.col("list_name").isin(*dotted_lists))
                        .select(F.lower(F.concat("term", F.lit("."))).alias("stop")))
    return plain.unionByName(dotted).distinct()


def remove_stopwords(tokens: DataFrame, stops: DataFrame, key: str = "article_id") -> DataFrame:
    """Drop tokens equal to a stop word ignoring case; renumber ``pos`` from 0 per document."""
    kept = tokens.join(stops, F.lower(tokens["token"]) == stops["stop"], "left_anti")
    w = Window.partitionBy(key).orderBy("pos")
    return kept.withColumn("pos", (F.row_number().over(w) - 1).cast("int")).select(key, "pos", "token")


def stopfree_words(docs: DataFrame, stops: DataFrame, key: str = "article_id", col: str = "title",
                   out: str = "words") -> DataFrame:
    """``key`` and the array of the document's tokens without stop words, in order.

    The stop list is a maintained list of a few hundred words, so it is matched within each row and
    nothing is shuffled.
    """
    listed = stops.select(F.collect_set("stop")).scalar()
    with_stops = docs.select(key, whitespace_tokens(F.col(col)).alias("_tokens"), listed.alias("_stops"))
    return with_stops.select(key, F.filter("_tokens", lambda t: ~F.array_contains(F.col("_stops"), F.lower(t))).alias(out))


def join_tokens(docs: DataFrame, tokens: DataFrame, key: str = "article_id",
                out: str = "clean_title") -> DataFrame:
    """One string per document of ``docs``: its tokens in ``pos`` order joined by spaces.

    Documents without tokens get the empty string.
    """
    joined = (tokens.groupBy(key)
                    .agg(F.array_join(
                        F.transform(F.array_sort(F.collect_list(F.struct("pos", "token"))),
                                    lambda s: s["token"]), " ").alias(out)))
    return (docs.select(key).join(joined, key, "left")
                .select(key, F.coalesce(F.col(out), F.lit("")).alias(out)))


def block_fragments(stop_terms: DataFrame) -> DataFrame:
    """Distinct blocklist fragments."""
    return stop_terms.filter(F.col("list_name") == "block").select(F.col("term").alias("fragment")).distinct()


def cloud_candidates(tokens: DataFrame, max_len: int = MAX_CLOUD_TOKEN_LENGTH) -> DataFrame:
    """Tokens of at most ``max_len`` code points."""
    return tokens.filter(F.char_length("token") <= max_len)


def blocked_tokens(candidates: DataFrame, fragments: DataFrame) -> DataFrame:
    """Distinct candidate tokens that contain any fragment, paired with each such fragment.

    Containment is a literal, case-sensitive substring test. The join runs on distinct
    tokens only, so its cost follows the vocabulary, not the token count.
    """
    words = candidates.select("token").distinct()
    return words.join(fragments, F.instr(words["token"], fragments["fragment"]) > 0, "inner")


def cloud_tokens(tokens: DataFrame, fragments: DataFrame, key: str = "article_id",
                 max_len: int = MAX_CLOUD_TOKEN_LENGTH) -> DataFrame:
    """Stop-free tokens of at most ``max_len`` code points containing no blocklisted fragment.

    ``pos`` keeps the position among the stop-free tokens (not renumbered).
    """
    candidates = cloud_candidates(tokens, max_len)
    blocked = blocked_tokens(candidates, fragments).select("token").distinct()
    return candidates.join(blocked, "token", "left_anti").select(key, "pos", "token")


def top_words(words: DataFrame, col: str = "token", top: int = 200) -> DataFrame:
    """The ``top`` commonest words: ``rank, word, n, weight = n / largest n``.

    Ties go by word in code-point order. Counting combines map-side; the final ranking
    touches only ``top`` rows.
    """
    return rank_words(words.groupBy(F.col(col).alias("word")).agg(F.count(F.lit(1)).alias("n")), top)


def rank_words(counts: DataFrame, top: int = 200) -> DataFrame:
    """:func:`top_words` for words already counted: ``word, n``."""
    best = counts.orderBy(F.desc("n"), F.asc("word")).limit(top)
    w = Window.orderBy(F.desc("n"), F.asc("word"))
    return (best.withColumn("rank", F.row_number().over(w).cast("int"))
                .withColumn("weight", F.col("n") / F.max("n").over(Window.partitionBy()))
                .select("rank", "word", "n", "weight"))


def cloud_word_runs(cloud: DataFrame, english_stops: DataFrame, key: str = "article_id") -> DataFrame:
    """Normalised cloud words per token, in token then run order, before plural folding.

    Runs come from :func:`textlab.functions.text.cloud_words`; all-digit runs and runs
    equal (ignoring case) to an English stop word are dropped. Columns:
    ``key, pos, sub, word``.
    """
    runs = cloud.select(key, "pos", F.posexplode(cloud_words(F.col("token"))).alias("sub", "word"))
    runs = runs.filter((F.length("word") > 0) & ~F.col("word").rlike("\\A[0-9]+\\z"))
    runs = runs.filter(~F.col("word").rlike("\\A\\p{Nd}+\\z"))
    return runs.join(english_stops, F.lower(runs["word"]) == english_stops["stop"], "left_anti")


def fold_plurals(words: DataFrame, col: str = "word") -> DataFrame:
    """Replace a word ending in 's' (not 'ss') by the word without it when that also occurs.

    Pass distinct words with their counts: the words that end in 's' are then few rows per key.
    """
    vocab = words.select(F.col(col).alias("singular")).distinct()
    candidate = F.when(F.col(col).endswith("s") & ~F.col(col).endswith("ss"),
                       F.expr(f"substring({col}, 1, char_length({col}) - 1)"))
    marked = words.withColumn("_singular", candidate)
    plural = marked.filter(F.col("_singular").isNotNull())
    folded = (plural.join(vocab, F.col("_singular") == F.col("singular"), "left")
                    .withColumn(col, F.coalesce("singular", col)).select(*words.columns))
    return folded.unionByName(marked.filter(F.col("_singular").isNull()).select(*words.columns))
