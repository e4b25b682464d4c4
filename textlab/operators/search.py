"""Finding the texts that match others best, by BM25."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlab.operators.joins import salted_join
from textlab.operators.products import best_products
from textlab.session import write_table

K1, B = 1.2, 0.75
DIGITS = 9  # of scores; the rest may differ by the order in which they were summed


def word_index(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``word, match_id, weight`` for the words in ``wanted`` and the texts that hold them.

    ``texts`` has ``match_id`` and the array ``words``, ``wanted`` the distinct ``word``. Weights lack the
    factor that depends on the word alone. A word found in most texts is spread over many tasks.
    """
    mean = texts.select(F.avg(F.size("words"))).first()[0] or 1.0
    tokens = texts.select("match_id", F.size("words").alias("size"), F.explode("words").alias("word"))
    found = salted_join(tokens, wanted, "word", "inner", salt=F.xxhash64("match_id"))
    counts = found.groupBy("word", "match_id", "size").agg(F.count(F.lit(1)).alias("n"))
    weight = F.col("n") * (K1 + 1) / (F.col("n") + K1 * (1 - B) + F.col("size") * (K1 * B / mean))
    return counts.select("word", "match_id", weight.alias("weight"))


def best_matches(searches: DataFrame, texts: DataFrame, k: int = 10) -> DataFrame:
    """``search_id, rank, match_id, score`` of the ``k`` best texts for each search, of those that share a word.

    ``searches`` has ``search_id`` and ``texts`` has ``match_id``, both with an array ``words``. A word counts
    once in a search. Equal scores are ranked by ``match_id``.
    """
    texts = write_table(texts, "searched-texts")
    asked = write_table(searches.select("search_id", F.explode(F.array_distinct("words")).alias("word")), "search-words")
    index = write_table(word_index(texts, asked.select("word").distinct()), "word-index")
    counts = index.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (texts.count() - F.col("n") + 0.5) / (F.col("n") + 0.5))
    rare = salted_join(asked, counts.select("word", rarity.alias("weight")), "word", "inner", salt=F.xxhash64("search_id"))
    return best_products(write_table(_by_id(rare, "search_id"), "weighted-searches"),
                         write_table(_by_id(index, "match_id"), "weighted-texts"), k, DIGITS)


def _by_id(entries: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` with the arrays ``terms`` and ``weights``."""
    words = F.array_sort(F.collect_list(F.struct("word", "weight")))
    return entries.groupBy(key).agg(words.alias("_w")).select(key, F.col("_w.word").alias("terms"), F.col("_w.weight").alias("weights"))
