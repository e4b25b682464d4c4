"""Exact top-k cosine neighbours of sparse unit vectors.

Equal vectors are searched once. Every different vector is scored against all others, block by
block, and only the best are kept, so no pairs are stored. Similarities are summed in term order,
so ``sim(a, b)`` and ``sim(b, a)`` are the same number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlab.operators.joins import salted_join
from textlab.operators.products import BLOCK, best_products
from textlab.operators.ranking import top_k_per_group
from textlab.session import write_table

EPS = 1e-12
DIGITS = 12  # similarities equal to so many decimals are ranked by id


def _ranked(sims: DataFrame, top: int) -> DataFrame:
    s = sims.filter(F.col("sim") > F.lit(EPS)).withColumn("_key", F.round("sim", DIGITS))
    return top_k_per_group(s, ["doc"], [F.desc("_key"), F.asc("other")], top, "rank",
                           salt_col=F.xxhash64("other")).drop("_key")


def top_neighbours(postings: DataFrame, top: int = 5, block: int = BLOCK) -> DataFrame:
    """The ``top`` most similar other documents of each document.

    ``postings`` holds ``doc, term, weight`` with unit-length rows. Returns
    ``doc, rank, other, sim``; documents without any neighbour above 1e-12 have no rows.
    """
    entries = F.array_sort(F.collect_list(F.struct("term", "weight")))
    vectors = write_table(postings.groupBy("doc").agg(entries.alias("_v")).select(
        "doc", F.md5(F.col("_v").cast("string")).alias("vector"),
        F.aggregate("_v", F.lit(0.0), lambda acc, x: acc + x["weight"] * x["weight"]).alias("own")), "vectors")
    # The smallest ids of each vector are all that can rank among anyone's neighbours.
    copies = write_table(top_k_per_group(vectors, ["vector"], [F.asc("doc")], top + 1, "_c", salt_col=F.xxhash64("doc")),
                         "vector-copies")
    firsts = copies.filter("_c = 1").select("vector", F.col("doc").alias("first"))
    named = copies.join(firsts, "vector").select("first", F.col("doc").alias("copy"), "own")
    distinct = write_table(postings.join(firsts.select(F.col("first").alias("doc")), "doc", "left_semi"),
                           "distinct-postings")
    found = write_table(_distinct_neighbours(distinct, top, block), "vector-neighbours")
    others = (found.join(named, F.col("other") == F.col("first"))
                   .select("doc", F.col("copy").alias("other"), "sim")
                   .unionByName(named.select(F.col("first").alias("doc"), F.col("copy").alias("other"),
                                             F.col("own").alias("sim"))))
    # One more than wanted, as a document isn't its own neighbour.
    lists = (_ranked(others, top + 1).groupBy(F.col("doc").alias("first"))
             .agg(F.array_sort(F.collect_list(F.struct("rank", "other", "sim"))).alias("near"))
             .join(firsts, "first").select("vector", "near"))
    near = salted_join(vectors.select("doc", "vector"), lists, "vector", "inner", salt=F.xxhash64("doc"))
    mine = F.slice(F.filter("near", lambda x: x["other"] != F.col("doc")), 1, top)
    return (near.select("doc", F.posexplode(mine).alias("pos", "x"))
                .select("doc", (F.col("pos") + 1).alias("rank"), F.col("x.other").alias("other"), F.col("x.sim").alias("sim")))


def _distinct_neighbours(postings: DataFrame, top: int, block: int) -> DataFrame:
    """``doc, rank, other, sim`` for postings without equal vectors."""
    entries = F.array_sort(F.collect_list(F.struct("term", "weight")))
    vectors = write_table(postings.groupBy("doc").agg(entries.alias("_v")).select(
        "doc", F.col("_v.term").alias("terms"), F.col("_v.weight").alias("weights")), "distinct-vectors")
    # One more than wanted, as a document is found among its own neighbours.
    found = best_products(vectors.withColumnRenamed("doc", "search_id"), vectors.withColumnRenamed("doc", "match_id"),
                          top + 1, DIGITS, block)
    others = found.filter("search_id != match_id").select(F.col("search_id").alias("doc"), F.col("match_id").alias("other"),
                                                          F.col("score").alias("sim"))
    return _ranked(others, top).select("doc", "rank", "other", "sim")
