"""Vote forecasts: the laws any forecast must keep, on made-up petitions and on the board's."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from textlab.operators.forecast import forecast_totals
from textlab.plans.forecast import final_votes_forecast

SCHEMA = ("article_id long, start date, category string, title string, content string, first_day long, total long, "
          "train boolean")


def petition(i, first_day, total, train, category="c", title="a title", content="some words"):
    return i, dt.date(2025, 1, 1) + dt.timedelta(days=i % 300), category, title, content, first_day, total, train


@pytest.mark.parametrize("times", [1, 3, 250])
def test_a_fixed_multiple_is_learned(spark, times):
    rng = random.Random(times)
    rows = []
    for i in range(500):
        first = int(10 ** rng.uniform(0, 4))
        text = " ".join(rng.choice("lorem ipsum dolor sit amet".split()) for _ in range(9))
        rows.append(petition(i, first, first * times, i < 350, rng.choice(["x", "y ", None]), rng.choice([text, None, ""]), text))
    got = forecast_totals(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r["article_id"] for r in got) == list(range(350, 500))
    mean = sum(r[6] for r in rows[:350]) / 350
    error = sum(abs(r["total"] - r["forecast"]) for r in got)
    assert error < 0.05 * sum(abs(r["total"] - mean) for r in got)


@pytest.mark.parametrize("training", [0, 1, 2, 7])
def test_few_and_odd_petitions(spark, training):
    rows = [petition(i, i % 3, 1 + i, True) for i in range(training)]
    rows += [petition(90, 0, 4, False, None, None, None), petition(91, 10**12, 10**12, False, "", "", "")]
    got = {r["article_id"]: r for r in forecast_totals(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {90, 91}
    assert all(math.isfinite(r["forecast"]) and r["forecast"] >= r["first_day"] for r in got.values())


def test_what_a_petition_is_about_helps_where_it_matters(spark):
    rng = random.Random(4)
    rows = []
    for i in range(600):
        first, hot = rng.randrange(1, 50), rng.random() < 0.5
        rows.append(petition(i, first, first * (20 if hot else 2), i < 420, title="school lunch" if hot else "road works"))
    got = forecast_totals(spark.createDataFrame(rows, SCHEMA))
    assert got.select(F.avg(F.abs(F.col("total") - F.col("forecast")) / F.col("total"))).first()[0] < 0.3


def test_later_votes_of_test_petitions_change_nothing(spark, tmp_path):
    source = data_dir("sf0.001")
    posts = spark.read.parquet(f"{source}/petition_posts.parquet")
    votes = spark.read.parquet(f"{source}/petition_votes.parquet")
    before = {r["article_id"]: r for r in final_votes_forecast(spark, source).collect()}
    again = {r["article_id"]: r for r in final_votes_forecast(spark, source).collect()}
    assert before == again and before
    starts = posts.select("article_id", "start").distinct().filter(F.col("article_id").isin(list(before)))
    more = starts.select((F.col("article_id") + 10**9).alias("vote_id"), "article_id", F.lit("someone new").alias("voter_key"),
                         F.lit("web").alias("channel"), (F.col("start") + F.expr("INTERVAL 5 DAYS")).alias("voted_at"))
    posts.write.parquet(f"{tmp_path}/petition_posts.parquet")
    votes.unionByName(more.withColumn("received_at", F.col("voted_at"))).write.parquet(f"{tmp_path}/petition_votes.parquet")
    after = {r["article_id"]: r for r in final_votes_forecast(spark, str(tmp_path)).collect()}
    assert {i: r["forecast"] for i, r in after.items()} == {i: r["forecast"] for i, r in before.items()}
    assert all(after[i]["total"] == before[i]["total"] + 1 for i in before)
