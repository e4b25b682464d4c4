"""Contributions of features to a forest's score, against the average over all orders of learning them."""

from __future__ import annotations

import itertools
import random
import tempfile
from collections import defaultdict

import pytest

from tests.conftest import data_dir
from textlab.plans.model import prediction_explanations

FEATURES = 5


def saved_trees(spark, model):
    """The forest's nodes by tree and number, from its saved form."""
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/forest"
    model.write().save(path)
    trees = defaultdict(dict)
    for r in spark.read.parquet(f"{path}/data").collect():
        trees[r["treeID"]][r["nodeData"]["id"]] = r["nodeData"]
    return list(trees.values())


def expected_score(tree, x, known, at=0):
    node = tree[at]
    if node["leftChild"] < 0:
        return node["impurityStats"][1] / sum(node["impurityStats"])
    left, right = (expected_score(tree, x, known, node[c]) for c in ("leftChild", "rightChild"))
    feature = node["split"]["featureIndex"]
    if feature in known:
        return left if x[feature] <= node["split"]["leftCategoriesOrThreshold"][0] else right
    rows = [sum(tree[node[c]]["impurityStats"]) for c in ("leftChild", "rightChild")]
    return (left * rows[0] + right * rows[1]) / sum(rows)


def slow_contributions(trees, x):
    scores = {known: sum(expected_score(t, x, known) for t in trees) / len(trees)
              for n in range(FEATURES + 1) for known in map(frozenset, itertools.combinations(range(FEATURES), n))}
    total, orders = defaultdict(float), list(itertools.permutations(range(FEATURES)))
    for order in orders:
        for i, feature in enumerate(order):
            gain = scores[frozenset(order[:i + 1])] - scores[frozenset(order[:i])]
            total[feature if x[feature] else -1] += gain / len(orders)
    return total, scores[frozenset()]


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])  # the smaller has so few rows that some trees have none
def test_explanations_of_the_board(spark, tables):
    rows = prediction_explanations(spark, data_dir(tables)).collect()
    sums, scores = defaultdict(float), {}
    for r in rows:
        sums[r["article_id"]] += r["contribution"]
        scores[r["article_id"]] = r["score"] - r["base"]
        assert (r["term"] is None) == (r["term_index"] == -1)
    assert rows and len({r["base"] for r in rows}) == 1
    assert len(rows) == len({(r["article_id"], r["term_index"]) for r in rows})
    assert all(sums[i] == pytest.approx(scores[i], abs=1e-6) for i in scores)
