"""Topic models: what any good one must satisfy, on made-up bodies and on the board's."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from textlab.operators.topics import fit_topics, main_topics
from textlab.plans.topics import petition_topics

POSTS = ("article_id bigint, start date, end date, answered int, votes bigint, category string, title string, "
         "content string")


def board(spark, folder, bodies, stops=()):
    """A folder with petitions of the given bodies and a stop list."""
    spark.createDataFrame([(i, None, None, 0, 5, None, None, b) for i, b in enumerate(bodies)], POSTS).write.parquet(
        f"{folder}/petition_posts.parquet")
    spark.createDataFrame([(i, "korean", t) for i, t in enumerate(stops)], "term_id bigint, list_name string, term string") \
         .write.parquet(f"{folder}/stop_terms.parquet")
    return str(folder)


@pytest.mark.parametrize("bodies, words, longest", [(60, 20, 8), (400, 60, 40)])
def test_two_disjoint_word_sets_are_told_apart(spark, tmp_path, bodies, words, longest):
    rng = random.Random(bodies)
    texts = [" ".join(f"{side}{int(rng.random() ** 2 * words):02}" for _ in range(rng.randrange(2, longest)))
             for _ in range(bodies // 2) for side in ("left", "right")]
    texts += texts[:20]  # equal bodies
    found = {r["article_id"]: r for r in petition_topics(spark, board(spark, tmp_path, texts)).collect()}
    assert sorted(found) == list(range(len(texts)))
    sides = {}
    for i, r in found.items():
        sides.setdefault(r["topic"], [0, 0])[i % 2] += 1
        assert 0 <= r["topic"] < 20 and 0.05 <= r["share"] <= 1
    assert sum(map(max, sides.values())) >= 0.9 * len(texts)
    for i in range(20):
        assert (found[i]["topic"], found[i]["share"]) == (found[bodies + i]["topic"], found[bodies + i]["share"])


def test_bodies_without_words_have_no_topic(spark, tmp_path):
    folder = board(spark, tmp_path, [None, "", "a ! b", "The THE the", "real words here", "x" * 30_000], ["the"])
    assert {r["article_id"] for r in petition_topics(spark, folder).collect()} == {4, 5}


def test_no_petitions(spark, tmp_path):
    assert petition_topics(spark, board(spark, tmp_path, [])).collect() == []


def test_rare_words_only(spark):
    docs = spark.createDataFrame([(1, ["a", "a", "b"]), (2, ["c"])], "id long, words array<string>")
    fitted = fit_topics(docs, topics=4, vocabulary=2, iterations=3)
    assert {r["id"]: (r["topic"], r["share"]) for r in main_topics(docs, fitted).collect()}[2] == (0, 0.25)
    weights = fitted.heaviest_words(2).groupBy("topic").agg(F.sum("weight").alias("all"), F.count("word").alias("n")).collect()
    assert len(weights) == 4 and all(abs(r["all"] - 1) < 1e-9 and r["n"] == 2 for r in weights)


def test_topics_of_the_board_repeat(spark):
    first, second = (sorted(map(tuple, petition_topics(spark, data_dir("sf0.001")).collect())) for _ in range(2))
    assert first == second and len({topic for _, topic, _ in first}) > 1


def test_the_order_of_texts_does_not_matter(spark):
    rng = random.Random(3)
    rows = [(i, [f"w{int(rng.random() ** 2 * 300)}" for _ in range(rng.randrange(1, 60))]) for i in range(300)]
    found = []
    for parts in (1, 7):
        rng.shuffle(rows)
        docs = spark.createDataFrame(rows, "id long, words array<string>").repartition(parts)
        found.append(sorted(map(tuple, main_topics(docs, fit_topics(docs, iterations=5)).select("id", "topic", "share").collect())))
    assert found[0] == found[1] and len(found[0]) == 300
