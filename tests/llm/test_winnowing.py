"""Winnowed fingerprints and the pairing of neighbouring rows against plain versions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from textlab.llm import next_row, winnowing
from textlab.llm.next_row import with_next_row

BITS = winnowing.BITS


def slow_winnow(text, gram, window):
    """``position -> hash`` of a text, window by window."""
    if not text:
        return {}
    codes = [ord(c) for c in text.ljust(gram, "\0")]
    hashed = []
    for i in range(len(codes) - gram + 1):
        value = 0
        for code in codes[i:i + gram]:
            value = (value * winnowing.BASE + code) % winnowing.PRIME
        hashed.append(value)
    chosen = {}
    for start in range(max(1, len(hashed) - window + 1)):
        low = min(hashed[start:start + window])
        at = max(i for i in range(start, min(start + window, len(hashed))) if hashed[i] == low)
        chosen[at] = low
    return chosen


def unpacked(grams):
    return {g >> BITS: g & (1 << BITS) - 1 for g in grams}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    made = ["", "a", "ab" * 3, "x" * 500, "ab" * 200, "é\U0001F600" * 40, "line\nbreak \t" * 9, "\0", "1234567", "12345678"]
    made += ["".join(rng.choice("abé \U0001F600") for _ in range(rng.randrange(1, 120))) for _ in range(150)]
    return made


@pytest.mark.parametrize("gram, window", [(16, 32), (8, 4), (2, 2)])
@pytest.mark.parametrize("piece", [1 << 16, 8])
def test_fingerprints_equal_a_search_of_every_window(spark, texts, monkeypatch, gram, window, piece):
    monkeypatch.setattr(winnowing, "PIECE", piece)  # a small one cuts short texts as it would long ones
    rows = spark.createDataFrame([*enumerate(texts), (-1, None)], "id long, text string")
    got = rows.select("id", winnowing.winnow(F.col("text"), gram, window).alias("marks")).collect()
    assert len(got) == len(texts) + 1
    for i, marks in got:
        text = texts[i] if i >= 0 else ""
        assert [m["gram"] for m in marks] == sorted(m["gram"] for m in marks)
        assert unpacked([m["gram"] for m in marks]) == slow_winnow(text, gram, window)
        for m in marks:  # the shortest beginning that has the entry
            if m["end"] <= len(text):
                assert m["gram"] >> BITS in slow_winnow(text[:m["end"]], gram, window)
                shorter = text[:m["end"] - 1]
                assert len(shorter) < gram + window - 1 or m["gram"] >> BITS not in slow_winnow(shorter, gram, window)


def test_spliced_texts_need_only_their_seam(spark, texts):
    rng = random.Random(8)
    rows = []
    for first in texts:
        second = rng.choice(texts)
        kept, taken = rng.randrange(len(first) + 1), rng.randrange(len(second) + 1)
        rows += [(first, second, kept, taken), (first, second, len(first), 0), (first, second, 0, len(second))]
    frame = spark.createDataFrame(rows, "first string, second string, kept int, taken int")
    whole = F.concat(F.substring("first", F.lit(1), F.col("kept")), F.substring("second", F.lit(1), F.col("taken")))
    marks = {c: winnowing.winnow(F.col(c), 4, 8) for c in ("first", "second")}
    got = frame.select(whole.alias("whole"), winnowing.spliced(
        whole, F.col("kept"), F.col("taken"), marks["first"], marks["second"], 4, 8).alias("grams")).collect()
    assert len(got) == len(rows)
    for text, grams in got:
        assert len(grams) == len(set(grams)) and unpacked(grams) == slow_winnow(text, 4, 8)


def test_shared_passages_leave_a_common_hash(spark):
    rng = random.Random(2)

    def noise():
        return "".join(rng.choice("abcdefgh ") for _ in range(rng.randrange(200)))

    rows = []
    for _ in range(60):
        passage = "".join(rng.choice("abcdefgh ") for _ in range(winnowing.guarantee()))
        rows.append((noise() + passage + noise(), noise() + passage + noise()))
    frame = spark.createDataFrame(rows, "a string, b string")
    own = [winnowing.hashes(F.transform(winnowing.winnow(F.col(c)), lambda m: m["gram"])) for c in "ab"]
    assert frame.filter(F.size(F.array_intersect(*own)) > 0).count() == 60


@pytest.mark.parametrize("ids", [[], [5], [3, 3, 1], [None, 4, 9, None], [*range(50), 10**12, -7], [1] * 20 + [2, 3]])
def test_every_row_meets_the_next(spark, monkeypatch, ids):
    monkeypatch.setattr(next_row, "ROWS", 4)
    rows = [(i, f"t{n:03}") for n, i in enumerate(ids)]
    frame = spark.createDataFrame(rows, "id long, text string").repartition(3)
    got = with_next_row(frame, "id", {"shown": F.upper("text")}, ["text"])
    assert got.columns == ["id", "text", "shown", "next"]
    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    expected = {text: order[(i + 1) % len(order)][1].upper() for i, (_, text) in enumerate(order)}
    found = got.collect()
    assert len(found) == len(rows) and {r["text"]: r["next"]["shown"] for r in found} == expected


def test_texts_are_hashed_in_batches(spark):
    """All characters of a text are hashed by column expressions over arrays, without Python on the executors."""
    marks = spark.createDataFrame([("some text",)], "text string").select(winnowing.winnow(F.col("text")))
    plan = marks._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "lambda" in plan
