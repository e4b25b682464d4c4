"""Neighbour search, near-duplicate pairs and components against brute force."""

from __future__ import annotations

import glob
import itertools
import math
import random
import tempfile
import time

import pytest

from textlab.operators import duplicates as D
from textlab.operators.similarity import top_neighbours
from textlab.session import write_table


def unit_rows(rng, docs, terms, hot_term):
    # Made-up unit vectors for the test; most documents share one hot term.
    rows = []
    for d in range(docs):
        chosen = set(rng.sample(range(terms), rng.randint(1, 4)))
        if rng.random() < 0.6:
            chosen.add(hot_term)
        w = {t: rng.choice([1.0, 2.0, 3.0]) for t in chosen}
        norm = math.sqrt(sum(v * v for v in w.values()))
        rows += [(d, t, v / norm) for t, v in w.items()]
    return rows


def brute_top(rows, top):
    vec = {}
    for d, t, w in rows:
        vec.setdefault(d, {})[t] = w
    out = {}
    for a in vec:
        sims = []
        for b in vec:
            if a != b:
                s = sum(w * vec[b].get(t, 0.0) for t, w in vec[a].items())
                if s > 1e-12:
                    sims.append((round(s, 12), b, s))
        sims.sort(key=lambda x: (-x[0], x[1]))
        out[a] = [(b, s) for _, b, s in sims[:top]]
    return out


@pytest.mark.parametrize("k_postings", [2, 8, 64])
def test_top_neighbours_matches_brute_force(spark, k_postings):
    rng = random.Random(7)
    rows = unit_rows(rng, 60, 12, hot_term=0)
    df = spark.createDataFrame(rows, "doc long, term int, weight double")
    got = {}
    for r in top_neighbours(df, 5, k_postings).collect():
        got.setdefault(r.doc, []).append((r.rank, r.other, r.sim))
    expected = brute_top(rows, 5)
    for a, exp in expected.items():
        mine = [(o, s) for _, o, s in sorted(got.get(a, []))]
        assert [o for o, _ in mine] == [o for o, _ in exp], a
        assert all(s == pytest.approx(e) for (_, s), (_, e) in zip(mine, exp))


def test_neighbours_among_many_equal_vectors(spark):
    # A third of the documents have the same made-up vector, and pairs share another.
    rows = [(d, 1, 1.0) for d in range(0, 60, 3)]
    rows += [(d, t, w) for d in range(1, 60, 3) for t, w in ((1, 0.6), (2 + d // 6, 0.8))]
    got = {}
    for r in top_neighbours(spark.createDataFrame(rows, "doc long, term int, weight double"), 5, 4).collect():
        got.setdefault(r.doc, []).append((r.rank, r.other))
    for doc, expected in brute_top(rows, 5).items():
        assert sorted(got[doc]) == [(i + 1, other) for i, (other, _) in enumerate(expected)], doc


def test_similarity_is_symmetric(spark):
    rows = unit_rows(random.Random(3), 40, 6, hot_term=1)
    df = spark.createDataFrame(rows, "doc long, term int, weight double")
    res = {(r.doc, r.other): r.sim for r in top_neighbours(df, 39, 4).collect()}
    for (a, b), s in res.items():
        if (b, a) in res:
            assert res[(b, a)] == s


def brute_pairs(sets, t):
    out = {}
    for (a, sa), (b, sb) in itertools.combinations(sorted(sets.items()), 2):
        j = len(sa & sb) / len(sa | sb)
        if j >= t:
            out[(a, b)] = j
    return out


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(11)
    base = [[f"w{i}_{k}" for k in range(rng.randint(3, 12))] for i in range(15)]
    docs = []
    for i in range(90):
        words = list(base[i % 15])
        if rng.random() < 0.5:
            words.append(f"extra{rng.randint(0, 3)}")
        if rng.random() < 0.3 and len(words) > 3:
            words.pop(0)
        docs.append((i, " ".join(words)))
    df = spark.createDataFrame(docs, "article_id long, text string")
    from pyspark.sql import functions as F
    sets_df = D.word_sets(df, "article_id", F.col("text"))
    got = {(r.article_id_a, r.article_id_b): r.jaccard for r in D.near_duplicate_pairs(sets_df).collect()}
    sets = {i: set(t.lower().split()) for i, t in docs}
    expected = brute_pairs(sets, 0.8)
    assert set(got) == set(expected)
    assert all(got[p] == pytest.approx(expected[p]) for p in got)
    clusters = {r.article_id: (r.cluster_id, r.cluster_size) for r in D.clusters(sets_df).collect()}
    parent = {i: i for i in sets}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in expected:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for i in sets:
        comps.setdefault(find(i), []).append(i)
    want = {i: (min(m), len(m)) for m in comps.values() if len(m) >= 2 for i in m}
    assert clusters == want


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_few_unlike_sets_are_compared_in_full(spark, threshold):
    # Made-up texts from a small vocabulary, so that nearly all of them share rare words.
    rng = random.Random(5)
    sets = {i: set(rng.sample(range(200), rng.randint(1, 60))) for i in range(300)}
    for i in range(300, 360):
        sets[i] = set(rng.sample(sorted(sets[i - 300]), max(1, len(sets[i - 300]) * 9 // 10)))
    reps = spark.createDataFrame([(i, sorted(map(str, s))) for i, s in sets.items()], "rep long, words array<string>")
    expected = brute_pairs(sets, threshold)
    assert {(r.rep_a, r.rep_b) for r in D.similar_set_pairs(reps, threshold).collect()} == set(expected)
    assert D._candidates(reps, threshold).count() <= 2 * len(expected) + 100


def shuffle_files(spark):
    folder = spark.conf.get("spark.local.dir", tempfile.gettempdir())
    return set(glob.glob(f"{folder}/**/blockmgr-*/*/shuffle_*.data", recursive=True))


def test_a_written_table_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    table = write_table(spark.range(10_000).repartition(7, "id"), "numbers")
    for _ in range(50):
        if not shuffle_files(spark) - before:
            break
        time.sleep(0.2)
    assert not shuffle_files(spark) - before
    assert table.count() == 10_000
