"""Different voters in ranges of days, against exact sets."""

from __future__ import annotations

import datetime as dt
import random

from tests.conftest import data_dir, duck
from textlab.operators.active_voters import active_voters, daily_voter_sketches
from textlab.plans import votes

VOTES = "voter_key string, voted_at timestamp"
EXACT = """
WITH v AS (SELECT DISTINCT voter_key, CAST(timezone('UTC', voted_at) AS DATE) AS day FROM petition_votes WHERE voter_key IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM v)
SELECT d.day, count(DISTINCT v.voter_key) FILTER (v.day = d.day), count(DISTINCT v.voter_key) FILTER (v.day > d.day - 7),
       count(DISTINCT v.voter_key)
FROM d JOIN v ON v.day <= d.day AND v.day > d.day - 28 GROUP BY d.day
"""


def exact(rows):
    pairs = {(v, t.date()) for v, t in rows if v is not None and t is not None}
    first, last = min(d for _, d in pairs), max(d for _, d in pairs)
    out = {}
    for i in range((last - first).days + 1):
        day = first + dt.timedelta(days=i)
        counts = [len({v for v, d in pairs if day - dt.timedelta(days=n) < d <= day}) for n in (1, 7, 28)]
        if counts[2]:
            out[day] = tuple(counts)
    return out


def test_few_voters_are_counted_exactly_also_in_parts(spark):
    rng = random.Random(8)
    days = [0, 1, 2, 9, 10, 40, 41, 100]  # gaps of more than a week and of more than four
    rows = [(rng.choice([None, *"abcdefghij", "A"]), dt.datetime(2025, 1, 1, rng.randrange(24)) + dt.timedelta(days=rng.choice(days)))
            for _ in range(200)] + [("k", None)]
    whole = daily_voter_sketches(spark.createDataFrame(rows, VOTES))
    parts = None
    for at in (0, 60, 130):  # overlapping parts
        parts = daily_voter_sketches(spark.createDataFrame(rows[at:at + 80], VOTES), parts)
    for sketches in (whole, parts):
        assert {r[0]: tuple(r[1:]) for r in active_voters(sketches).collect()} == exact(rows)
    assert active_voters(daily_voter_sketches(spark.createDataFrame([], VOTES))).count() == 0


def test_counts_of_the_vote_log_are_close(spark):
    got = {r[0]: tuple(r[1:]) for r in votes.active_voters(spark, data_dir("sf0.01")).collect()}
    expected = {r[0]: r[1:] for r in duck("sf0.01").execute(EXACT).fetchall()}
    assert got.keys() == expected.keys()
    for column in range(3):
        near = [abs(got[d][column] - n[column]) <= 0.05 * n[column] for d, n in expected.items()]
        assert sum(near) >= 0.95 * len(near)
        assert all((got[d][column] == 0) == (n[column] == 0) for d, n in expected.items())
