"""Plan shape checks, and exactness when one petition holds a third of all events."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.test_oracles import job
from textlab.operators.ranking import top_k_per_group
from textlab.plans.oracles import ORACLES

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
# Jobs that parse raw export files run the per-file record splitter in Python by design.
PARSES_EXPORTS = {"csv_export_ingest", "export_record_rejects", "petition_upsert_from_exports",
                  "petition_version_history"}


@pytest.mark.parametrize("name", sorted(set(ORACLES) - PARSES_EXPORTS))
def test_no_python_in_plan(spark, name):
    plan = job(name)(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), name


def test_band_filter_reaches_the_scan(spark):
    from textlab.plans import common
    plan = common.labeled(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(votes,100)" in plan and "LessThanOrEqual(votes,200000)" in plan


def skewed_events(spark, n=3000, seed=3):
    # Made-up vote events: petition 1 receives a third of them, often at the same instant.
    rng = random.Random(seed)
    t0 = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(n):
        art = 1 if i % 3 == 0 else 2 + i % 7
        minutes = rng.choice([0, 0, 1, 2, 5, 30, 61]) + i // 20
        rows.append((i, art, f"v{i}", "web", t0 + dt.timedelta(minutes=minutes, seconds=rng.randint(0, 2)),
                     t0 + dt.timedelta(days=1)))
    return spark.createDataFrame(rows, "vote_id long, article_id long, voter_key string, channel string, "
                                       "voted_at timestamp, received_at timestamp").withColumn(
        "start", F.lit(dt.date(2025, 1, 1)))


def test_top_k_with_a_hot_group(spark):
    rng = random.Random(1)
    rows = [("hot" if i % 2 else f"g{i % 5}", i, rng.randint(0, 50)) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, id long, v long")
    got = {(r.g, r.rank): r.id for r in top_k_per_group(df, ["g"], [F.desc("v"), F.asc("id")], 10,
                                                          salt_col=F.xxhash64("id"), salt_buckets=16).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        best = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:10]
        want.update({(g, i + 1): r[1] for i, r in enumerate(best)})
    assert got == want


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_equals_plain_join(spark, how):
    from textlab.operators.joins import salted_join
    # Made-up rows: key 1 holds half of the big side; key 99 has no partner.
    big = spark.createDataFrame([(i, 1 if i % 2 else i % 13, f"x{i}") for i in range(2000)] + [(5000, 99, "y")],
                                "id long, k long, v string")
    small = spark.createDataFrame([(k, f"s{k}") for k in range(13)], "k long, s string")
    got = sorted(map(tuple, salted_join(big, small, "k", how, salt=F.xxhash64("id"), salt_buckets=8)
                     .select("id", "k", "v", "s").collect()), key=repr)
    want = sorted(map(tuple, big.join(small, "k", how).select("id", "k", "v", "s").collect()), key=repr)
    assert got == want
