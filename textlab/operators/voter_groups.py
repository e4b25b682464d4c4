"""Voters who voted on nearly the same set of petitions, and the groups they form.

Two sets are close when their Jaccard similarity is at least ``threshold``. The search is exact. Every
set lists its petitions in one order, the most-voted last. Close sets then share several petitions at
the beginning, so every set is filed under each combination of ``depth`` of its first petitions, and
only sets filed under the same combination are compared. Small sets use deeper combinations: a few
popular petitions say little alone, but much together. A combination under which very many sets are
filed is cut into slices that meet pairwise.

Only a sketch of each set is filed: some bits set by its petitions. Every petition that one of two sets
lacks changes one bit at most, so sketches with too many different bits rule a pair out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlab.operators.components import connected_components
from textlab.operators.joins import salted_join
from textlab.session import write_table

#: Largest set size that uses combinations of this many petitions; larger sets use single ones.
DEPTHS = ((10, 3), (40, 2))
POPULAR_SHARE = 0.0001  # of all votes; so at most 10,000 petitions count as popular
SLICE = 2000  # sets of one side of a comparison
SKETCH = 4  # times 64 bits


def voter_sets(events: DataFrame, min_petitions: int = 3) -> DataFrame:
    """``voter_key, petitions`` for voters with at least ``min_petitions`` different petitions.

    The petitions are in one order for all voters: by id, but popular ones at the end, the most
    popular last. Events without a voter are ignored, repeated ones count once.
    """
    votes = events.filter(F.col("voter_key").isNotNull()).select("voter_key", "article_id").distinct()
    counts = events.groupBy("article_id").agg(F.count(F.lit(1)).alias("popularity"))
    total = counts.select(F.coalesce(F.sum("popularity"), F.lit(0))).scalar()
    popular = counts.filter(F.col("popularity") >= total * F.lit(POPULAR_SHARE))
    placed = votes.join(F.broadcast(popular), "article_id", "left").select(
        "voter_key", F.struct(F.coalesce("popularity", F.lit(0)).alias("popularity"), "article_id").alias("petition"))
    sets = placed.groupBy("voter_key").agg(F.sort_array(F.collect_list("petition")).alias("petitions"))
    return (sets.filter(F.size("petitions") >= min_petitions)
                .select("voter_key", F.transform("petitions", lambda p: p["article_id"]).alias("petitions")))


def _combinations(items: Column, depth: int) -> Column:
    """Every choice of ``depth`` items in order, as hashes."""
    last = F.size(items) - 1

    def choose(chosen: list[Column], start: Column, left: int) -> Column:
        if not left:
            return F.array(F.xxhash64(F.lit(depth), *chosen))
        # ``sequence`` counts downwards when it ends before it starts.
        places = F.when(start <= last, F.sequence(start, last)).otherwise(F.array().cast("array<int>"))
        return F.flatten(F.transform(places, lambda i: choose([*chosen, F.get(items, i)], i + 1, left - 1)))

    return choose([], F.lit(0), depth)


def _filed(sets: DataFrame, threshold: float) -> DataFrame:
    """Every set once for each combination it is filed under, with the depth of the combination.

    A set uses the depth for its own size, and those of the smaller sets that may be close to it.
    """
    size = F.size("petitions")
    smallest = F.ceil(size * F.lit(threshold) - 1e-9).cast("int")  # of a close set, and of the petitions shared
    bounds = [(0, *DEPTHS[0])] + [(low, high, depth) for (low, _), (high, depth) in zip(DEPTHS, DEPTHS[1:])]
    bounds.append((DEPTHS[-1][0], None, 1))
    parts = []
    for low, high, depth in bounds:
        meets = (size > low) & (smallest <= high if high else F.lit(True))
        first = F.slice("petitions", F.lit(1), size - smallest + depth)
        parts.append(F.when(meets & (size >= depth), _combinations(first, depth)).otherwise(F.array().cast("array<bigint>")))
    filed = F.explode(reduce(lambda a, b: F.concat(a, b), parts)).alias("filed")
    return sets.select("rep", size.alias("size"), *_sketch(F.col("petitions")), filed)


def _sketch(petitions: Column) -> list[Column]:
    """The columns ``bits_0`` and on: one bit for each petition, chosen by its hash."""
    def add(part: int):
        def mark(bits: Column, petition: Column) -> Column:
            place = F.pmod(F.xxhash64(petition), F.lit(64 * SKETCH))
            bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
            return F.when(F.floor(place / 64) == part, bits.bitwiseOR(bit)).otherwise(bits)
        return mark

    return [F.aggregate(petitions, F.lit(0).cast("long"), add(part)).alias(f"bits_{part}") for part in range(SKETCH)]


def close_sets(sets: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``a, b`` for the pairs of rows of ``sets`` (``rep, petitions``) whose petitions are nearly the same.

    Sets have three petitions or more and are listed in one common order.
    """
    filed = write_table(_filed(sets, threshold), "filed-sets")
    crowded = (filed.groupBy("filed").agg(F.ceil(F.count(F.lit(1)) / SLICE).cast("int").alias("slices"))
                    .filter("slices > 1"))
    slices = F.coalesce("slices", F.lit(1))
    placed = (salted_join(filed, crowded, "filed", "left", salt=F.xxhash64("rep"))
              .withColumn("own", F.pmod(F.xxhash64("rep"), slices).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), slices - 1)))
              .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("other", "slices"))
    a, b = placed.alias("a"), placed.alias("b")
    both = F.col("a.size") + F.col("b.size")
    different = sum(F.bit_count(F.col(f"a.bits_{i}").bitwiseXOR(F.col(f"b.bits_{i}"))) for i in range(SKETCH))
    candidates = a.join(b, (F.col("a.filed") == F.col("b.filed")) & (F.col("a.low") == F.col("b.low"))
                        & (F.col("a.high") == F.col("b.high")) & (F.col("a.rep") < F.col("b.rep"))
                        # Two slices compare their own sets elsewhere.
                        & ((F.col("a.low") == F.col("a.high")) | (F.col("a.own") != F.col("b.own")))
                        & (different <= both * F.lit((1 - threshold) / (1 + threshold)) + 1e-9))
    pairs = candidates.select(F.col("a.rep").alias("a"), F.col("b.rep").alias("b")).distinct()
    own, other = (sets.select(F.col("rep").alias(c), F.col("petitions").alias(f"in_{c}")) for c in "ab")
    shared = F.size(F.array_intersect("in_a", "in_b"))
    either = F.size("in_a") + F.size("in_b") - shared
    return pairs.join(own, "a").join(other, "b").filter(shared >= either * F.lit(threshold) - 1e-9).select("a", "b")


def voter_groups(events: DataFrame, min_petitions: int = 3, threshold: float = 0.8) -> DataFrame:
    """``voter_key, group_id, group_size, petitions`` for voters linked to others by close sets.

    Groups are the connected components of all links, named by their smallest voter key. Voters with
    equal sets are compared as one. ``threshold`` is at least 0.8 for sets of three petitions or more
    to share enough of them.
    """
    voters = write_table(voter_sets(events, min_petitions).withColumn("digest", F.sha2(F.array_join("petitions", ","), 256)),
                         "voter-sets")
    distinct = write_table(voters.groupBy("digest").agg(F.min("voter_key").alias("rep"), F.count(F.lit(1)).alias("voters"),
                                                        F.first("petitions").alias("petitions")), "distinct-voter-sets")
    components = connected_components(close_sets(distinct, threshold), "a", "b").withColumnRenamed("node", "rep")
    grouped = (distinct.select("digest", "rep", "voters").join(components, "rep", "left")
                       .select("digest", "voters", F.coalesce("component", "rep").alias("group_id")))
    sizes = grouped.groupBy("group_id").agg(F.sum("voters").alias("group_size")).filter("group_size > 1")
    # Many voters may share one set.
    return (salted_join(voters.select("voter_key", "digest", F.size("petitions").cast("long").alias("petitions")),
                        grouped.join(sizes, "group_id").select("digest", "group_id", "group_size"), "digest", "inner",
                        salt=F.xxhash64("voter_key"))
            .select("voter_key", "group_id", "group_size", "petitions"))
