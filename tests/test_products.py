"""Best weighted matches, block by block, against scoring everything at once."""

from __future__ import annotations

import numpy as np

from textlab.operators.products import best_products


def test_best_of_many_blocks(spark):
    # Made-up weights with many equal scores; every text shares a term with most searches.
    rng = np.random.default_rng(3)
    weights = rng.integers(0, 3, (900, 8)) / 4
    rows = [(i, [int(t) for t in np.flatnonzero(w)], [float(x) for x in w[w > 0]]) for i, w in enumerate(weights)]
    texts = spark.createDataFrame(rows, "match_id long, terms array<int>, weights array<double>")
    searches = spark.createDataFrame(rows[:90], "search_id long, terms array<int>, weights array<double>")
    for block in (60, 10_000):
        found = {}
        for r in best_products(searches, texts, 4, 9, block).collect():
            found.setdefault(r["search_id"], {})[r["rank"]] = (r["match_id"], r["score"])
        for i in range(90):
            scores = weights @ weights[i]
            order = [int(j) for j in np.lexsort((np.arange(900), -scores)) if scores[j] > 0][:4]
            assert [found.get(i, {})[n + 1] for n in range(len(order))] == [(j, scores[j]) for j in order]
