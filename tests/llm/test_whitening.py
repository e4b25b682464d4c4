"""Spectral divide and conquer, and whitening by it, against plain versions."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from textlab.llm import embedding_whitening, queries
from textlab.llm.spectral_split import eigenvectors, polar_factor

SCHEMA = "vec_id long, embedding array<float>, label int, n long, size int, steps string"


@pytest.mark.parametrize("size", [1, 2, 3, 17, 64])
@pytest.mark.parametrize("spectrum", ["random", "graded", "repeated", "centred", "constant"])
def test_eigenvectors(size, spectrum):
    rng = np.random.default_rng(size)
    values = {"random": rng.normal(size=size), "graded": 10.0 ** -np.linspace(0, 12, size),
              "repeated": np.resize([5.0, 1.0, 0.0, -3.0], size), "centred": np.arange(size) - (size - 1) / 2,
              "constant": np.full(size, 7.0)}[spectrum]
    basis, _ = np.linalg.qr(rng.normal(size=(size, size)))
    matrix = (basis * values) @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = eigenvectors(matrix)
    assert np.allclose(found, np.sort(values)[::-1], rtol=0, atol=1e-13 * size)
    assert np.allclose(vectors.T @ vectors, np.eye(size), atol=1e-13 * size)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13 * size)


def test_polar_factor_holds_the_signs():
    rng = np.random.default_rng(3)
    basis, _ = np.linalg.qr(rng.normal(size=(9, 9)))
    values = np.array([3.0, -2, 1e-9, -1e-12, 40, -7, 0.5, 6, -0.1])
    assert np.allclose(polar_factor((basis * values) @ basis.T), (basis * np.sign(values)) @ basis.T, atol=1e-3)


def slow_whitening(rows):
    """``vec_id -> (deviation, whitened without signs)``, with explained shares and the number of distinct vectors."""
    usable = {i: v for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    steps = {i: [math.floor(64 * float(np.float32(x))) + 1_000_000 for x in v] for i, v in usable.items()}
    distinct = np.array(sorted(set(map(tuple, steps.values()))), object)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = ((distinct * n - sums) / n).astype(float)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    keep = values > values[0] * 1e-9
    values, vectors = values[keep][:16], vectors[:, keep][:, :16]
    out = {}
    for i, x in steps.items():
        far = [n * a - s for a, s in zip(x, sums)]
        out[i] = sum(d * d for d in far), np.abs((np.array(far, float) / n) @ vectors / np.sqrt(values))
    return out, values / np.trace(centred.T @ centred / n), n


def check(spark, tmp_path, rows):
    full = [(i, v, 1, 5, 6, "s") for i, v in rows]
    spark.createDataFrame(full, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = queries.whitened_vectors(spark, str(tmp_path)).collect()
    expected, explained, n = slow_whitening(rows)
    assert sorted((r["vec_id"], r["component"]) for r in got) == [
        (i, c) for i in sorted(expected) for c in range(1, len(explained) + 1)]
    for r in got:
        deviation, white = expected[r["vec_id"]]
        assert (r["n"], r["deviation"]) == (n, deviation)
        assert abs(abs(r["whitened"]) - white[r["component"] - 1]) < 1e-6
        assert r["explained"] == pytest.approx(explained[r["component"] - 1], rel=1e-6)
        assert r["identity_error"] < 1e-9
    signs = {}
    for r in got:  # the components of all rows have the same signs
        signs.setdefault(r["vec_id"], {})[r["component"]] = r["whitened"]
    return signs


def test_whitening(spark, tmp_path):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 3 / (d + 1)) + d for d in range(20)]) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(200)]  # copies count once
    rows += [(2000, None), (2001, []), (2002, [None] * 20), (2003, [math.nan] * 20), (2004, [math.inf] + [0.0] * 19)]
    white = check(spark, tmp_path, rows)
    plain = np.array([[white[i][c] for c in sorted(white[i])] for i in range(300)])
    assert np.allclose(plain.T @ plain / 300, np.eye(16), atol=1e-3)  # wrong signs in some rows would show here


def test_constant_dimensions_give_fewer_components(spark, tmp_path):
    rng = random.Random(6)
    white = check(spark, tmp_path, [(i, [rng.random() * 9, 4.0, rng.random() * 5, 4.0]) for i in range(40)])
    assert {len(w) for w in white.values()} == {2}


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])], [(i, [1.0, 2.0]) for i in range(9)]])
def test_nothing_to_whiten(spark, tmp_path, rows):
    spark.createDataFrame([(i, v, 1, 5, 6, "s") for i, v in rows], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.whitened_vectors(spark, str(tmp_path)).collect() == []


def test_other_lengths_and_huge_numbers(spark):
    rows = [(i, [float(i % 5), float(i % 7)]) for i in range(60)] + [(90, [1.0]), (91, [1e30, 0.0]), (92, [2e9, 1.0])]
    frame = spark.createDataFrame([(i, v, 1, 5, 6, "s") for i, v in rows], SCHEMA)
    grid = embedding_whitening.grid_vectors(frame)
    got = {r["vec_id"]: r for r in embedding_whitening.whiten(grid, embedding_whitening.fit_whitening(grid)).collect()}
    assert set(got) == {*range(60), 92}  # 1e30 doesn't fit into 64 bits
    assert got[92]["deviation"] is None  # nor does this sum of squares
