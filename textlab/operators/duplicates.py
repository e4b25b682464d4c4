"""Near-duplicate petitions by word-set Jaccard similarity, and their clusters.

Pairs are found exactly with a prefix-filter join: order every set's words from rarest
to commonest; two sets with Jaccard ``>= t`` must share a word among the first
``|A| - ceil(t * |A|) + 1`` words of each. Only those prefix words are joined. In a language
with a limited vocabulary most pairs that meet there are unlike, so the join itself compares
short fingerprints and passes on only pairs that may be alike. These are verified on the full
sets, so no pair is missed and none is capped. The join runs in several passes over different
words, so that only a part of the prefixes is on the executors' disks at a time.
Identical sets (flood copies) are collapsed to one representative first; their member
pairs all have similarity 1.
"""

from __future__ import annotations

import math
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlab.functions.text import analyzer_words
from textlab.operators.components import connected_components
from textlab.operators.joins import salted_join
from textlab.session import write_table

THRESHOLD = 0.8
# Fingerprints have so many times 64 bits. Sets of more than LARGE words fill a short one and have a long one too.
SHORT, LONG, LARGE = 4, 32, 150
ROUNDING = 1e-6
COMMON_WORDS = 50_000  # whose numbers of sets are told apart; all others count as equally rare
PASSES = 4


def word_sets(docs: DataFrame, key: str = "article_id", text: F.Column | None = None) -> DataFrame:
    """Distinct analyzer words of each document, sorted, with a digest of the set."""
    words = F.array_sort(F.array_distinct(analyzer_words(text)))
    return (docs.select(key, words.alias("words"))
                .filter(F.size("words") > 0)
                .withColumn("set_hash", F.sha2(F.array_join("words", "\u0001"), 256)))


def _representatives(sets: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    reps = sets.groupBy("set_hash").agg(F.min(key).alias("rep"), F.first("words").alias("words"),
                                        F.count(F.lit(1)).alias("copies"))
    members = salted_join(sets.select(key, "set_hash"), reps.select("set_hash", "rep"), "set_hash", "inner")
    return reps, members


def _fingerprint(words: F.Column, size: int) -> F.Column:
    """The bits that the words of a set are hashed to, as an array of ``size`` times 64 bits.

    Each bit in which two sets differ stands for a word that only one of them has.
    """
    def bits(k: F.Column) -> F.Column:
        own = F.filter(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.pmod(h, F.lit(size)) == k)
        return F.aggregate(own, F.lit(0).cast("long"), lambda all_bits, h: all_bits.bitwiseOR(F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(h, 8), F.lit(64)).cast("int"))))

    return F.transform(F.sequence(F.lit(0), F.lit(size - 1)), bits)


def _rarest_first(reps: DataFrame) -> DataFrame:
    """``rep, ranked``: the words of each set, those in the fewest sets first.

    Any order that is the same for all sets will do, so only the commonest words are counted out.
    """
    counts = reps.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    common = {r["word"]: r["n"] for r in counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).collect()}
    known = reps.sparkSession.sparkContext.broadcast(common)

    @F.pandas_udf("array<string>")
    def by_rarity(words: pd.Series) -> pd.Series:
        n = known.value
        return words.map(lambda own: sorted(own, key=lambda w: (n.get(w, 0), w)))

    return reps.select("rep", by_rarity("words").alias("ranked"))


def _candidates(reps: DataFrame, threshold: float) -> DataFrame:
    """``rep_a, rep_b``: pairs that share a prefix word and whose fingerprints allow for ``threshold``."""
    bits = [f"bits{k}" for k in range(SHORT)]
    ranked = _rarest_first(reps)
    size = F.size("ranked")
    # A set shares more words with a larger one than with a smaller one, so its prefix is shorter there.
    least = {"small": size * (2 * threshold / (1 + threshold)), "large": size * threshold}
    band = F.floor(F.log(size.cast("double")) / max(-math.log(threshold), 0.01) + ROUNDING)
    sets = write_table(ranked.select(
        "rep", size.alias("n"), band.alias("band"), _fingerprint(F.col("ranked"), SHORT).alias("short"),
        F.when(size > LARGE, _fingerprint(F.col("ranked"), LONG)).alias("long"),
        *[F.slice("ranked", 1, (size - F.ceil(n - ROUNDING) + 1).cast("int")).alias(side) for side, n in least.items()]),
        "set-prefixes").withColumns({x: F.get("short", F.lit(k)) for k, x in enumerate(bits)})
    # A larger set within the threshold is in the same band of sizes or the next.
    small = sets.select(F.explode("small").alias("word"), "rep", "n", *bits, "long", "band").withColumn(
        "band", F.explode(F.array("band", F.col("band") + 1)))
    large = sets.select(F.explode("large").alias("word"), "rep", "n", *bits, "long", "band")
    a, b = small.alias("a"), large.alias("b")
    n_a, n_b = F.col("a.n"), F.col("b.n")
    differ = sum((F.bit_count(F.col(f"a.{x}").bitwiseXOR(F.col(f"b.{x}"))) for x in bits), F.lit(0))
    differ_long = F.aggregate(F.zip_with("a.long", "b.long", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0),
                              lambda total, n: total + n)
    most = (n_a + n_b) * ((1 - threshold) / (1 + threshold)) + ROUNDING
    fits = ((n_a < n_b) | ((n_a == n_b) & (F.col("a.rep") < F.col("b.rep")))) & (n_a >= n_b * threshold - ROUNDING) \
        & (differ <= most) & (F.col("a.long").isNull() | F.col("b.long").isNull() | (differ_long <= most))
    same = (F.col("a.word") == F.col("b.word")) & (F.col("a.band") == F.col("b.band"))
    found = []
    for k in range(PASSES):
        part = F.pmod(F.xxhash64("word"), F.lit(PASSES)) == k
        pairs = a.filter(part).join(b.filter(part).hint("merge"), same & fits)
        found.append(write_table(pairs.select(F.least("a.rep", "b.rep").alias("rep_a"),
                                              F.greatest("a.rep", "b.rep").alias("rep_b")).distinct(), "similar-sets"))
    return reduce(DataFrame.unionByName, found).distinct()


def similar_set_pairs(reps: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Pairs of representatives ``(rep_a < rep_b)`` with exact Jaccard ``>= threshold``."""
    reps = write_table(reps.select("rep", "words"), "different-sets")
    # Written, so that its size is known: a few pairs are sent to the sets, instead of moving all sets.
    cand = write_table(_candidates(reps, threshold), "similar-sets")
    named = reps.join(cand.select(F.explode(F.array("rep_a", "rep_b")).alias("rep")).distinct(), "rep", "left_semi")
    ra = named.select(F.col("rep").alias("rep_a"), F.col("words").alias("wa"))
    rb = named.select(F.col("rep").alias("rep_b"), F.col("words").alias("wb"))
    inter = F.size(F.array_intersect("wa", "wb"))
    union = F.size("wa") + F.size("wb") - inter
    return (cand.join(ra, "rep_a").join(rb, "rep_b")
                .withColumn("jaccard", inter / union)
                .filter(F.col("jaccard") >= F.lit(threshold))
                .select("rep_a", "rep_b", "jaccard"))


def near_duplicate_pairs(sets: DataFrame, key: str = "article_id", threshold: float = THRESHOLD) -> DataFrame:
    """All pairs ``article_id_a < article_id_b`` with word-set Jaccard ``>= threshold``."""
    reps, members = _representatives(sets, key)
    rep_pairs = similar_set_pairs(reps, threshold)
    ma = members.select(F.col("rep").alias("rep_a"), F.col(key).alias("x"))
    mb = members.select(F.col("rep").alias("rep_b"), F.col(key).alias("y"))
    across = (rep_pairs.join(ma, "rep_a").join(mb, "rep_b")
                       .select(F.least("x", "y").alias("article_id_a"), F.greatest("x", "y").alias("article_id_b"),
                               "jaccard"))
    # Copies of one set are pairwise identical; these pairs are part of the answer.
    ca, cb = members.alias("ca"), members.alias("cb")
    within = (ca.join(cb, (F.col("ca.set_hash") == F.col("cb.set_hash")) & (F.col(f"ca.{key}") < F.col(f"cb.{key}")))
                .select(F.col(f"ca.{key}").alias("article_id_a"), F.col(f"cb.{key}").alias("article_id_b"),
                        F.lit(1.0).alias("jaccard")))
    return across.unionByName(within)


def clusters(sets: DataFrame, key: str = "article_id", threshold: float = THRESHOLD) -> DataFrame:
    """Components of the near-duplicate graph with at least two members.

    Copies of one word set are joined through their representative, so the quadratic
    within-copy pairs are never built. Returns ``key, cluster_id, cluster_size``.
    """
    reps, members = _representatives(sets, key)
    rep_pairs = similar_set_pairs(reps, threshold)
    comp = connected_components(rep_pairs, "rep_a", "rep_b")
    rep_comp = (reps.select("rep").join(comp.withColumnRenamed("node", "rep"), "rep", "left")
                    .select("rep", F.coalesce("component", "rep").alias("cluster_id")))
    labelled = members.join(rep_comp, "rep")
    sizes = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labelled.join(sizes, "cluster_id").filter(F.col("cluster_size") >= 2)
                    .select(key, "cluster_id", F.col("cluster_size").cast("long")))
