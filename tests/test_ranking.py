"""Exact k-th values, exact ranks and components against plain Python."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from textlab.operators.components import connected_components
from textlab.operators.ranking import hash_rank, kth_smallest


def test_kth_smallest_matches_sorting(spark):
    rng = random.Random(4)
    rows = [(g, rng.choice([0, 0, 0, 1, 5, 9]) if g == "hot" else rng.randint(-50, 50))
            for g in ["hot"] * 400 + ["a"] * 37 + ["b"] * 5 for _ in [0]]
    values = spark.createDataFrame(rows, "g string, v long")
    ks = spark.createDataFrame([(g, k) for g in ["hot", "a", "b"] for k in (1, 2, 5, 37, 200, 400, 401)],
                               "g string, k long")
    got = {(r.g, r.k): r.v for r in kth_smallest(values, ["g"], "v", ks, "k", buckets=8).collect()}
    want = {}
    for g in ["hot", "a", "b"]:
        s = sorted(v for gg, v in rows if gg == g)
        for k in (1, 2, 5, 37, 200, 400, 401):
            if k <= len(s):
                want[(g, k)] = s[k - 1]
    assert got == want


def test_hash_rank_is_exact(spark):
    df = spark.range(0, 500).withColumnRenamed("id", "key")
    h = F.md5(F.concat(F.lit("0:"), F.col("key").cast("string")))
    ranked = hash_rank(df.withColumn("_h", h), [F.col("_h"), F.col("key")],
                       F.conv(F.substring("_h", 1, 2), 16, 10).cast("int"), "rank")
    got = {r.key: r["rank"] for r in ranked.collect()}
    order = sorted(range(500), key=lambda k: (hashlib.md5(f"0:{k}".encode()).hexdigest(), k))
    assert got == {k: i + 1 for i, k in enumerate(order)}


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, 9), (9, 8), (500, 501)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    want = {n: 100 for n in range(100, 141)}
    want.update({7: 7, 8: 7, 9: 7, 500: 500, 501: 500})
    assert got == want


def test_components_with_hubs(spark):
    # One hub is the largest of its component and one lies in the middle; each has a third of all links.
    edges = [(5000, i) for i in range(1000, 1400)] + [(3000, i) for i in range(2800, 3200) if i != 3000]
    edges += [(i, i + 1) for i in range(0, 800, 2)] + [(1, 2), (2, 1), (4, 4), (1399, 2800)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    want = {i: i - i % 2 for i in range(3, 801) if i < 800} | {0: 0, 1: 0, 2: 0, 3: 0}
    want |= {i: 1000 for i in [*range(1000, 1400), *range(2800, 3200), 5000]}
    assert got == want


def test_components_without_links(spark):
    assert connected_components(spark.createDataFrame([(None, 1), (2, 2)], "src long, dst long")).collect() == []
