"""Live vote alerts against plain counting in order of receipt, with restarts and a repeated micro-batch."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest

from textlab.streaming import alerts as A
from textlab.streaming import votes as SV

START = dt.datetime(2025, 1, 1)
THRESHOLDS = (3, 10, 50, 200)


def made_up_votes(n=3000):
    """Votes in order of receipt: petition 1 has a third of them, some repeat, come late or don't count."""
    rng = random.Random(4)
    rows, now = [], START
    for i in range(n):
        now += dt.timedelta(seconds=rng.choice([0, 0, 20, 400]))
        cast = now - dt.timedelta(minutes=rng.choice([0, 1, 3000])) + dt.timedelta(days=rng.choice([0] * 9 + [40]))
        petition = 1 if i % 3 == 0 else rng.randrange(2, 30)
        rows.append((i, petition, rng.choice([None, *(f"v{k}" for k in range(400))]), "web", cast, now))
        if rng.random() < 0.1:
            rows.append(rng.choice(rows[-5:]))
    return sorted(rows, key=lambda r: (r[5], r[0]))


def expected_alerts(rows, known):
    voted, count, out = set(), {}, []
    for vote_id, petition, voter, _, cast, received in rows:
        inside = START <= cast < START + dt.timedelta(days=30)
        if petition in known and inside and voter is not None and (petition, voter) not in voted:
            voted.add((petition, voter))
            count[petition] = count.get(petition, 0) + 1
            if count[petition] in THRESHOLDS:
                out.append((petition, count[petition], vote_id, received))
    return sorted(out)


@pytest.mark.parametrize("cuts", [[3000], [5, 400, 401, 1700]])
def test_alerts_across_restarts(spark, cuts):
    rows, known = made_up_votes(), range(1, 25)
    petitions = spark.createDataFrame([(i, START.date()) for i in known], "article_id long, start date")
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    found = None
    for part, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
        spark.createDataFrame(rows[a:b], SV.VOTE_SCHEMA).write.parquet(f"{run}/landing/{part}")
        found = A.threshold_alerts(spark, f"{run}/landing/*/*.parquet", petitions, f"{run}/store", f"{run}/checkpoint",
                                   thresholds=THRESHOLDS)
    expected = expected_alerts(rows, known)
    assert sorted(map(tuple, found.collect())) == expected
    assert {t for _, t, _, _ in expected} == set(THRESHOLDS)


def test_a_repeated_batch_adds_nothing(spark):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, schema in (("alerts", A.ALERTS), ("totals", A.TOTALS)):
        spark.createDataFrame([], schema).write.parquet(f"{store}/{name}")
    rows, known = made_up_votes(), range(1, 25)
    petitions = spark.createDataFrame([(i, START.date()) for i in known], "article_id long, start date")

    def votes(end):
        return A.counted_votes(spark.createDataFrame(rows[:end], SV.VOTE_SCHEMA), petitions)

    for batch_id, end in ((0, 900), (0, 900), (1, len(rows)), (1, len(rows))):
        A.append_alerts(votes(end), batch_id, store, THRESHOLDS)
    got = spark.read.schema(A.ALERTS).parquet(f"{store}/alerts")
    assert sorted(map(tuple, got.collect())) == expected_alerts(rows, known)


def test_voters_are_kept_in_the_store_alone(spark):
    rows = made_up_votes(60)
    petitions = spark.createDataFrame([(1, START.date())], "article_id long, start date")
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, SV.VOTE_SCHEMA).write.parquet(f"{run}/landing/0")
    A.threshold_alerts(spark, f"{run}/landing/*/*.parquet", petitions, f"{run}/store", f"{run}/checkpoint")
    expected = {r[2] for r in rows if r[1] == 1 and r[2] is not None and START <= r[4] < START + dt.timedelta(days=30)}
    voters = [r["voter_key"] for r in spark.read.parquet(f"{run}/store/voters").collect()]
    assert sorted(voters) == sorted(expected) and not os.path.exists(f"{run}/checkpoint/state")
