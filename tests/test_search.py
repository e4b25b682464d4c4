"""Best matches by BM25 against scoring every text."""

from __future__ import annotations

import math
import random
from collections import Counter

from tests.conftest import data_dir
from textlab.operators.search import best_matches
from textlab.plans.similarity import petition_search


def slow_matches(searches, texts, k=10):
    """``search -> [(match, score)]`` by scoring every text."""
    counts = {i: Counter(words) for i, words in texts}
    held = Counter(w for c in counts.values() for w in c)
    mean = sum(len(words) for _, words in texts) / len(texts)
    out = {}
    for search, words in searches:
        scores = {}
        for i, own in counts.items():
            found = [w for w in set(words) if own[w]]
            if found:
                scores[i] = sum(math.log(1 + (len(texts) - held[w] + 0.5) / (held[w] + 0.5)) * 2.2 * own[w]
                                / (own[w] + 0.3 + 0.9 * own.total() / mean) for w in found)
        if scores:
            out[search] = sorted(scores.items(), key=lambda x: (-round(x[1], 9), x[0]))[:k]
    return out


def test_matches_equal_scoring_every_text(spark):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(150)]

    def words(n):  # the first word is in most texts
        return [vocabulary[int(len(vocabulary) * rng.random() ** 4)] for _ in range(n)]

    texts = [(i, words(rng.randrange(0, 40))) for i in range(500)] + [(900 + i, ["w1", "w2"]) for i in range(30)]
    searches = [(i, words(rng.randrange(0, 6))) for i in range(120)] + [(200, ["w0"]), (201, ["unknown"]), (202, ["w149", "w149", "w0"])]
    got = {}
    for r in best_matches(spark.createDataFrame(searches, "search_id long, words array<string>"),
                          spark.createDataFrame(texts, "match_id long, words array<string>")).collect():
        got.setdefault(r["search_id"], {})[r["rank"]] = (r["match_id"], r["score"])
    expected = slow_matches(searches, texts)
    assert got.keys() == expected.keys()
    for search, found in expected.items():
        assert [got[search][i + 1][0] for i in range(len(found))] == [i for i, _ in found]
        assert all(math.isclose(got[search][i + 1][1], score, rel_tol=1e-9) for i, (_, score) in enumerate(found))


def test_searches_of_the_board(spark):
    rows = petition_search(spark, data_dir("sf0.001")).collect()
    assert rows and all(1 <= r["rank"] <= 10 and r["score"] > 0 for r in rows)
    assert len({(r["article_id"], r["rank"]) for r in rows}) == len(rows)
