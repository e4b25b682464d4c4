"""Near-duplicate embeddings by counting collisions on random projections.

Two close vectors lie close together on every line they are projected on. For each of a few random
directions the vectors are sorted by their projection, and every vector collides with all others in
a window around its own. Pairs that collide often enough are compared exactly. How often follows
from the wanted recall: the chance that a pair just similar enough collides on a line is known.

Equal vectors are compared once. The vectors of one label are cut into slices, and every pair of
slices is a task of bounded size, so a label with a large share of all vectors spreads out. A task
returns one row per linked vector, never its pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlab.llm.grouping import smallest_reachable
from textlab.operators.components import connected_components
from textlab.session import write_table

PROJECTIONS = 16
WIDTH = 2.0  # half a window, in standard deviations of a just similar pair's difference
RECALL = 0.999
SLICE = 2048  # vectors of one side of a task
PAIRS = 1 << 15  # pairs compared at once


def needed_collisions(projections: int = PROJECTIONS, width: float = WIDTH, recall: float = RECALL) -> int:
    """The highest count that a just similar pair reaches with probability ``recall``."""
    hit = math.erf(width / math.sqrt(2))
    reached = 0.0
    for count in range(projections, 0, -1):
        reached += math.comb(projections, count) * hit**count * (1 - hit) ** (projections - count)
        if reached >= recall:
            return count
    return 0


def similar_pairs(queries: np.ndarray, others: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """``query, other`` row numbers of unit vectors with a similarity of ``cosine`` or more."""
    lines = np.random.default_rng(11).normal(size=(queries.shape[1], PROJECTIONS))
    reach = WIDTH * math.sqrt(2 - 2 * cosine)
    collisions = np.zeros((len(queries), len(others)), np.uint8)
    for own, their in zip((queries @ lines).T, (others @ lines).T):
        order = np.argsort(their)
        low = np.searchsorted(their[order], own - reach)
        high = np.searchsorted(their[order], own + reach, side="right")
        for row, a, b in zip(collisions, low.tolist(), high.tolist()):
            row[order[a:b]] += 1
    query, other = np.nonzero(collisions >= needed_collisions())
    close = [np.zeros(0, bool)]
    for at in range(0, len(query), PAIRS):
        part = slice(at, at + PAIRS)
        close.append(np.einsum("ij,ij->i", queries[query[part]], others[other[part]]) >= cosine)
    close = np.concatenate(close)
    return query[close], other[close]


def _usable_vectors(vectors: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """``vec_id, label, unit, digest``; ``unit`` is null for vectors that can't be compared."""
    def run(batches):
        for batch in batches:
            units = []
            for values in batch.column(2).to_pylist():
                unit = None
                if values and None not in values:
                    # Scaled first, so that very large or small numbers have a finite length.
                    x = np.array(values, np.float64)
                    top = np.abs(x).max()
                    if 0 < top < np.inf:
                        x = x / top
                        unit = (x / np.linalg.norm(x)).tobytes()
                units.append(unit)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(units, pa.binary())],
                                             ["vec_id", "label", "unit"])

    source = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(label).cast("string").alias("label"),
                            F.col(vector).cast("array<double>").alias("vector"))
    units = source.mapInArrow(run, "vec_id long, label string, unit binary")
    comparable = F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    return units.withColumn("digest", F.when(comparable, F.md5("unit")))


def vector_links(vectors: DataFrame, cosine: float = 0.93, key: str = "vec_id", vector: str = "embedding",
                 label: str = "label") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Vectors of the same label link when their cosine similarity is at least ``cosine``. ``n_links``
    counts the other vectors linked directly, ``component_id`` is the smallest id that links can reach
    and ``kept`` marks that vector. Vectors without a label, and those that are null, zero or hold a
    null or non-finite number, link with nothing. So do vectors of different lengths.
    """
    rows = write_table(_usable_vectors(vectors, key, vector, label), "unit-vectors")
    groups = ["label", "size"]
    distinct = write_table(
        rows.filter("digest is not null").withColumn("size", F.octet_length("unit"))
            .groupBy(*groups, "digest").agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"),
                                            F.first("unit").alias("unit")), "distinct-vectors")
    sizes = distinct.groupBy(*groups).agg(F.ceil(F.count(F.lit(1)) / SLICE).cast("int").alias("slices"))
    meets = F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("other")
    tasks = (distinct.join(sizes, groups).withColumn("own", F.pmod(F.xxhash64("rep"), "slices").cast("int"))
                     .select(*groups, "rep", "copies", "unit", "own", meets)
                     .select(*groups, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                             (F.col("own") <= F.col("other")).alias("asks"),
                             (F.col("own") >= F.col("other")).alias("answers"), "rep", "copies", "unit"))

    def link(task: pa.Table) -> pa.Table:
        rep, copies = task.column("rep").to_numpy(), task.column("copies").to_numpy()
        unit = np.frombuffer(b"".join(task.column("unit").to_pylist()), np.float64).reshape(len(rep), -1)
        asks, answers = (np.flatnonzero(task.column(c).to_numpy(zero_copy_only=False)) for c in ("asks", "answers"))
        a, b = similar_pairs(unit[asks], unit[answers], cosine)
        a, b = asks[a], answers[b]
        a, b = a[a != b], b[a != b]
        links = np.bincount(a, copies[b], len(rep))
        if len(asks) < len(rep):  # two slices: every pair was found from one side only
            links += np.bincount(b, copies[a], len(rep))
        linked = np.flatnonzero(links)
        root = smallest_reachable(np.arange(len(rep)), a, b)
        return pa.table({"rep": rep[linked], "links": links[linked].astype(np.int64), "root": rep[root[linked]]})

    found = write_table(tasks.groupBy(*groups, "low", "high").applyInArrow(link, "rep long, links long, root long"),
                        "vector-links")
    components = connected_components(found, "rep", "root").withColumnRenamed("node", "rep")
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    # Written, so that the join below can split a vector that very many rows share.
    known = write_table(
        distinct.join(links, "rep", "left").join(components, "rep", "left")
                .select("label", "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component", "rep").alias("component_id")), "vector-groups")
    return (rows.select("vec_id", "label", "digest").join(known, ["label", "digest"], "left")
                .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        F.coalesce("component_id", "vec_id").alias("component_id"))
                .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
