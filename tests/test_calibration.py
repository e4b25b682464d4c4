"""Calibrated probabilities: the best non-decreasing function of the score, and its laws."""

from __future__ import annotations

import random

import pytest

from textlab.operators.calibration import calibrate, fit_calibration, held_out_scores, squared_errors
from textlab.operators.features import tfidf_vectors

SCORES = "article_id long, label int, score double"


def best_fit(points):
    """Pooled means by the min-max formula, for ``(score, label)`` points."""
    scores = sorted({s for s, _ in points})

    def mean(a, b):
        inside = [label for s, label in points if a <= s <= b]
        return sum(inside) / len(inside)

    return {s: max(min(mean(a, b) for b in scores if b >= s) for a in scores if a <= s) for s in scores}


def test_the_fit_is_the_best_one(spark):
    rng = random.Random(3)
    # Labels follow the square of the score, and many scores are equal.
    points = [(s, int(rng.random() < s * s)) for s in (rng.randrange(21) / 20 for _ in range(400))]
    rows = spark.createDataFrame([(i, label, s) for i, (s, label) in enumerate(points)], SCORES).repartition(5)
    out = calibrate(rows, fit_calibration(rows))
    expected = best_fit(points)
    got = out.collect()
    assert all(r["probability"] == pytest.approx(expected[r["score"]]) for r in got)
    assert sum(r["probability"] for r in got) == pytest.approx(sum(label for _, label in points))
    errors = squared_errors(out).first()
    assert errors["n_rows"] == 400 and errors["probability_error"] < errors["score_error"]
    between = calibrate(spark.createDataFrame([(i, 0, i / 997) for i in range(998)], SCORES), fit_calibration(rows))
    rising = [r["probability"] for r in between.orderBy("score").collect()]
    assert rising == sorted(rising) and 0 <= rising[0] and rising[-1] <= 1


def test_without_rows_the_score_stays(spark):
    assert fit_calibration(spark.createDataFrame([], SCORES)) is None
    rows = spark.createDataFrame([(1, 1, 0.25)], SCORES)
    assert calibrate(rows, None).first()["probability"] == 0.25


def test_every_row_is_scored_by_a_forest_that_did_not_see_it(spark):
    # Made-up titles: each has a word of its own that gives its label away to a forest that saw it.
    docs = spark.createDataFrame([(i, f"own{i}", i % 2, i % 5) for i in range(60)],
                                 "article_id long, clean_title string, label int, fold int")
    vectors = tfidf_vectors(docs, [f"own{i}" for i in range(60)], [1.0] * 60)
    rows = held_out_scores(vectors, num_trees=10, max_depth=20).collect()
    assert sorted(r["article_id"] for r in rows) == list(range(60))
    right = sum((r["score"] > 0.5) == (r["label"] == 1) for r in rows)
    assert right <= 36
