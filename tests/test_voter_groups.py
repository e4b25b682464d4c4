"""Groups of coordinated voters against a comparison of all pairs of voters."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tests.conftest import data_dir
from textlab.operators import voter_groups
from textlab.plans.votes import coordinated_voter_groups


def slow_groups(events):
    """``voter -> (smallest voter of the group, its size, own petitions)`` for grouped voters."""
    sets = defaultdict(set)
    for voter, article in events:
        if voter is not None:
            sets[voter].add(article)
    voters = sorted(v for v in sets if len(sets[v]) >= 3)
    group = {v: v for v in voters}

    def top(v):
        while group[v] != v:
            v = group[v]
        return v

    for i, a in enumerate(voters):
        for b in voters[:i]:
            if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    members = defaultdict(list)
    for v in voters:
        members[top(v)].append(v)
    return {v: (g, len(m), len(sets[v])) for g, m in members.items() if len(m) > 1 for v in m}


def check(spark, events):
    frame = spark.createDataFrame(events, "voter_key string, article_id long").repartition(4)
    got = {r["voter_key"]: tuple(r)[1:] for r in voter_groups.voter_groups(frame).collect()}
    assert got == slow_groups(events)
    return got


@pytest.mark.parametrize("slice_size", [2000, 5])
@pytest.mark.parametrize("petitions", [12, 300])
def test_groups_equal_a_comparison_of_all_voters(spark, monkeypatch, petitions, slice_size):
    monkeypatch.setattr(voter_groups, "SLICE", slice_size)
    rng = random.Random(petitions + slice_size)
    events = []
    for group in range(40):
        base = set(rng.sample(range(petitions), rng.choice([3, 4, 5, 9, 10, 11, 12] if petitions == 12 else [3, 5, 12, 45, 60])))
        for copy in range(rng.randrange(1, 8)):
            own = set(base)
            for _ in range(rng.randrange(3)):
                own.symmetric_difference_update({rng.randrange(petitions)})
            if rng.random() < 0.4:
                own.add(0)  # a petition that very many voters share
            events += [(f"v{group}-{copy}", article) for article in own] * rng.choice([1, 2])
    events += [(None, article) for article in range(9)]
    assert len(check(spark, events)) > 20


def test_one_petition_in_a_third_of_all_sets_and_one_set_of_many_voters(spark):
    rng = random.Random(9)
    events = []
    for voter in range(600):
        own = rng.sample(range(1, 4000), 4) + [0] * (voter % 3 == 0)
        events += [(f"v{voter:03}", article) for article in ([1, 2, 3] if voter % 4 == 0 else own)]
    assert sum(size == 150 for _, size, _ in check(spark, events).values()) == 150


def test_no_events_and_few_petitions(spark):
    check(spark, [])
    check(spark, [("a", 1), ("b", 1), ("a", 2), ("b", 2)])


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01"])
def test_groups_of_the_vote_log(spark, dataset):
    got = {r["voter_key"]: tuple(r)[1:] for r in coordinated_voter_groups(spark, data_dir(dataset)).collect()}
    log = spark.read.parquet(f"{data_dir(dataset)}/petition_votes.parquet").select("voter_key", "article_id").collect()
    assert got == slow_groups([tuple(r) for r in log])
