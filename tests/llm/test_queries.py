"""The ready-made jobs, column by column, over small tables with odd rows made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest

from tests.llm.conftest import ODD_TEXTS
from tests.llm.test_duplicates import lower
from tests.llm.test_spelling_variants import slow_variants
from tests.llm.test_winnowing import slow_winnow
from textlab.llm import queries, winnowing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def tables(spark, tmp_path_factory):
    """Writes a table ``name`` of the given rows and returns the folder that holds it."""
    def write(name, rows, schema):
        folder = tmp_path_factory.mktemp("tables")
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
        return str(folder)
    return write


@pytest.fixture(scope="session")
def folder(tables):
    """Documents with null, blank, repeated and very long texts."""
    return tables("documents", [(i * 7, t, None, "s", None) for i, t in enumerate(ODD_TEXTS)], SCHEMA)


@pytest.fixture(scope="session")
def no_documents(tables):
    return tables("documents", [], SCHEMA)


def texts_of(spark, folder):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def shown(marks):
    return " ".join(f"{(at << 32) + value:X}" for at, value in sorted(marks.items()))


def check_fingerprints(spark, folder):
    texts = texts_of(spark, folder)
    order = sorted(texts, reverse=True)
    rows = queries.text_fingerprints(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for r in rows:
        text = texts[r["doc_id"]]
        following = texts[order[(order.index(r["doc_id"]) + 1) % len(order)]]
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert r["n_chars"] == len(text)
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        own, changed, other = (slow_winnow(t, winnowing.GRAM, winnowing.WINDOW) for t in (text, edited, following))
        assert (r["fingerprint"], r["edited_fingerprint"]) == (shown(own), shown(changed))
        assert r["near_edited"] == jaccard(set(own.values()), set(changed.values()))
        assert r["near_next"] == jaccard(set(own.values()), set(other.values()))


def test_fingerprints_of_odd_texts(spark, folder, no_documents):
    check_fingerprints(spark, folder)
    assert queries.text_fingerprints(spark, no_documents).count() == 0


def test_fingerprints_need_no_python_on_executors(spark, folder):
    plan = queries.text_fingerprints(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "Python" not in plan


def test_fingerprints_of_half_copied_texts(spark, tables):
    rng = random.Random(6)
    base = "".join(rng.choice("abcde fgh\n") for _ in range(900))
    rows = [(i, base[:i * 20] + "".join(rng.choice("xyz é") for _ in range(i * 7)), None, "s", 0) for i in range(40)]
    check_fingerprints(spark, tables("documents", rows, SCHEMA))


def check_spellings(spark, folder):
    counts = Counter()
    for doc, text in texts_of(spark, folder).items():
        for run in re.findall("[A-Za-zÀ-ÿ]+", text):
            word = lower(run)
            checksum = zlib.crc32(f"{doc}:{word}".encode())
            at = checksum % len(word)
            counts[word if checksum % 31 else word[:at] + word[at + 1:]] += 1
    expected = slow_variants({w: n for w, n in counts.items() if len(w) >= 7 and n >= 2})
    got = {r["word"]: tuple(r)[1:] for r in queries.variant_spellings(spark, folder).collect()}
    assert got == expected
    return got


def test_spellings(spark, folder, no_documents, tables):
    check_spellings(spark, folder)
    assert queries.variant_spellings(spark, no_documents).count() == 0
    rng = random.Random(1)
    words = ["Recherche", "wonderful", "WONDERFULLY", "Éléphants", "abc×def÷", "short", "gardening1gardens"]
    rows = [(i, " ".join(rng.choices(words, k=300)), None, "s", 0) for i in range(40)]
    assert any(form for form, *_ in check_spellings(spark, tables("documents", rows, SCHEMA)).values())
