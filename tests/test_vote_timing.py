"""Stretches of steady voting and counts as of a moment, against enumeration and plain counting."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.conftest import data_dir
from textlab.operators.as_of import counts_as_of
from textlab.operators.vote_pace import PRICE, stretches
from textlab.plans import exports, votes


def total_cost(counts, cuts):
    cost = 0.0
    for a, b in itertools.pairwise([0, *cuts, len(counts)]):
        n = sum(counts[a:b])
        cost += PRICE - (n * math.log(n / (b - a)) if n else 0)
    return cost


def slow_division(counts):
    """The best cuts among all divisions."""
    every = [cuts for k in range(len(counts)) for cuts in itertools.combinations(range(1, len(counts)), k)]
    costs = {cuts: total_cost(counts, cuts) for cuts in every}
    low = min(costs.values())
    return min((c for c in every if costs[c] <= low + 1e-6), key=lambda c: (len(c), c))


def test_divisions_equal_an_enumeration():
    rng = random.Random(1)
    series = [[0], [5], [0, 0, 9, 0], [40, 0, 40, 0], [0] * 9 + [50], [50] + [0] * 9, [30, 30, 0, 0, 0, 30, 30]]
    series += [[rng.choice([0, 0, 1, 3, 20, 60, 300]) for _ in range(rng.randrange(1, 12))] for _ in range(200)]
    for counts in series:
        found = stretches(np.array(counts))
        assert [a for a, _ in found][1:] == list(slow_division(counts)), counts
        assert [0, *(b for _, b in found)] == [*(a for a, _ in found), len(counts)]


def test_a_planted_burst_is_dated():
    counts = np.random.default_rng(2).poisson(1.0, 720)
    counts[300:324] += 40
    assert stretches(counts) == [(0, 300), (300, 324), (324, 720)]


def test_stretches_of_the_board(spark):
    folder = data_dir("sf0.001")
    rows = defaultdict(list)
    for r in votes.vote_pace_changes(spark, folder).collect():
        rows[r["article_id"]].append(r)
    tally = {r["article_id"]: r["valid_votes"] for r in votes.vote_tally_from_events(spark, folder).collect()}
    assert {i: sum(r["votes"] for r in found) for i, found in rows.items()} == tally
    for found in rows.values():
        found.sort(key=lambda r: r["stretch_no"])
        assert [r["stretch_no"] for r in found] == list(range(1, len(found) + 1))
        assert found[-1]["to_at"] - found[0]["from_at"] == dt.timedelta(days=30)
        for a, b in itertools.pairwise(found):
            assert a["to_at"] == b["from_at"] and a["votes_per_hour"] != b["votes_per_hour"]


@pytest.mark.parametrize("hours", [1, 500])
def test_counts_as_of_a_moment(spark, hours):
    rng = random.Random(hours)
    start = dt.datetime(2025, 3, 1)

    def some_time():  # often the same instant for events and moments
        return start + dt.timedelta(minutes=rng.randrange(0, hours * 60, 7 if hours == 1 else 211))

    events = [(1 if i % 3 == 0 else rng.randrange(20), some_time()) for i in range(3000)]  # one key has a third of them
    moments = [(rng.randrange(22), some_time()) for _ in range(300)]
    got = counts_as_of(spark.createDataFrame(events, "id long, at timestamp"),
                       spark.createDataFrame(moments + moments[:9], "id long, asked timestamp"), "id", "at", "asked").collect()
    assert Counter((r["id"], r["asked"], r["counted"]) for r in got) == Counter(
        (i, t, sum(k == i and at <= t for k, at in events)) for i, t in set(moments))


def test_counts_at_each_export(spark):
    folder = data_dir("sf0.001")
    received = defaultdict(list)
    for r in votes.valid_events(spark, folder).select("article_id", "received_at").collect():
        received[r["article_id"]].append(r["received_at"])
    expected = []
    for r in exports.csv_export_ingest(spark, folder).collect():
        n = sum(t <= r["exported_at"] for t in received[r["article_id"]])
        expected.append((r["export_id"], r["record_no"], r["article_id"], r["exported_at"], r["votes"], n, r["votes"] - n))
    assert sorted(map(tuple, votes.vote_counts_at_export(spark, folder).collect())) == sorted(expected)
    assert any(row[5] for row in expected)
