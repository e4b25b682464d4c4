"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

import pytest

from textlab.llm import spelling_variants


def one_letter_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def slow_variants(counts, ratio=10):
    """``word -> form, root, n, n_near, form_n`` by comparing all pairs."""
    form, near = {}, {}
    for word, n in counts.items():
        close = [w for w in counts if one_letter_apart(word, w)]
        near[word] = len(close)
        best = min(close, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= ratio * n else None
    out = {}
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, n, near[word], counts.get(form[word]))
    return out


def check(spark, counts):
    frame = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    got = {r["word"]: tuple(r)[1:] for r in spelling_variants.spelling_variants(frame).collect()}
    assert got == slow_variants(counts)


def made_up_words(rng, letters, lengths, many):
    """Words and chains of changed copies of them, ever rarer."""
    counts = {}
    while len(counts) < many:
        word = "".join(rng.choice(letters) for _ in range(rng.choice(lengths)))
        n = 10 ** rng.randrange(1, 6)
        for _ in range(rng.randrange(6)):
            counts.setdefault(word, n)
            at, letter = rng.randrange(max(len(word), 1)), rng.choice(letters)
            word = rng.choice([word[:at] + word[at + 1:], word[:at] + letter + word[at:],
                               word[:at] + letter + word[at + 1:]])
            n = max(1, n // rng.choice([1, 5, 10, 20]))
    return {w: n for w, n in counts.items() if len(w) >= 2}


@pytest.mark.parametrize("letters, lengths", [("ab", [2, 3, 4, 5, 6, 7]), ("abcdeféÿ", [7, 8, 9]), ("xyz", [12, 40])])
@pytest.mark.parametrize("size", [4096, 7])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, letters, lengths, size):
    monkeypatch.setattr(spelling_variants, "SLICE", size)  # a small one cuts every part into slices
    rng = random.Random(len(letters) * 100 + size)
    check(spark, made_up_words(rng, letters, lengths, 120 if letters == "ab" else 500))


def test_many_words_with_the_same_start_and_end(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "SLICE", 50)
    rng = random.Random(3)
    middle = {"".join(rng.choice("abcd") for _ in range(4)) for _ in range(200)}
    check(spark, {f"start{m}finish": rng.randrange(1, 400) for m in middle})


def test_empty_and_single_vocabularies(spark):
    check(spark, {})
    check(spark, {"lonely": 5})
    with pytest.raises(ValueError):
        spelling_variants.spelling_variants(spark.createDataFrame([], "word string, n long"), ratio=1)
