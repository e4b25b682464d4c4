"""Near-duplicate documents, repeated lines and near-duplicate vectors against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from textlab.llm import line_dedup, simhash_groups, vector_links
from textlab.operators.components import connected_components

BLANKS = "\x20\x09\x0a\x0b\x0c\x0d"


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def components(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            if (root[a], root[b]) != (low, low):
                root[a] = root[b] = low
                changed = True
    return root


def slow_fingerprint(text):
    words = re.findall(f"[^{BLANKS}]+", lower(text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def check_groups(docs, radius=3):
    got = simhash_groups.simhash_groups(docs, radius=radius)
    rows = got.select("doc_id", simhash_groups.hex_fingerprint("fp").alias("hex"), "component_id").collect()
    texts = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert sorted(map(str, (r["doc_id"] for r in rows))) == sorted(str(i) for i, _ in texts)
    prints = {i: slow_fingerprint(t) for i, t in texts if i is not None}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= radius]
    root = components(prints, links)
    for r in rows:
        if r["doc_id"] is not None:
            assert (r["hex"], r["component_id"]) == (f"{prints[r['doc_id']]:016x}", root[r["doc_id"]])
    return root


def test_groups_of_near_copies(documents):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for group in range(12):
        text = [rng.choice(words) for _ in range(300)]
        for copy in range(10):
            changed = list(text)
            for _ in range(copy // 3):
                changed[rng.randrange(300)] = rng.choice(words)
            rows.append((len(rows), " ".join(changed)))
    root = check_groups(documents(rows))
    assert 12 <= len(set(root.values())) < 100


def test_groups_with_odd_rows(odd_documents, documents):
    check_groups(odd_documents)
    assert simhash_groups.simhash_groups(documents([])).count() == 0


@pytest.mark.parametrize("shared_bits", [0, 40])
def test_tree_search_finds_exactly_the_near_values(shared_bits):
    rng = np.random.default_rng(5)
    value = rng.integers(0, 1 << (64 - shared_bits), 3000, dtype=np.uint64)
    group = np.sort(rng.integers(0, 5, 3000))
    a, b = simhash_groups.BKForest(group, value).search(group, value, 4)
    near = (np.bitwise_count(value[:, None] ^ value) <= 4) & (group[:, None] == group)
    assert set(zip(a.tolist(), b.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(near))))


def test_one_shard_cut_into_slices(spark, monkeypatch):
    monkeypatch.setattr(simhash_groups, "SLICE", 16)
    rng = random.Random(1)
    prints = {0}
    while len(prints) < 200:  # a chain of values that all share their upper half
        prints.add(rng.choice(sorted(prints)) ^ (1 << rng.randrange(24)) ^ (1 << rng.randrange(24)))
    prints = sorted(prints)
    fps = spark.createDataFrame([(p, i) for i, p in enumerate(prints)], "fp long, rep long")
    found = {r["node"]: r["component"] for r in
             connected_components(simhash_groups.near_links(fps, 3)).collect()}
    links = [(i, j) for i in range(200) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    root = components(range(200), links)
    assert all(found.get(i, i) == root[i] for i in range(200))


def slow_lines(texts):
    """``doc_id -> lines, kept text`` by the rule itself."""
    lines = {i: (t or "").split("\n") for i, t in texts}
    holders = {}
    for i, own in lines.items():
        for line in own:
            key = lower(line.strip(BLANKS))
            if len(key) >= 20:
                holders.setdefault(key, set()).add(i)
    out = {}
    for i, own in lines.items():
        kept = [x for x in own if not (len(h := holders.get(lower(x.strip(BLANKS)), ())) >= 3 and i != max(h))]
        out[i] = (len(own), len(own) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return out


def check_lines(docs):
    kept = line_dedup.apply_keep_bitmaps(docs, line_dedup.line_keep_bitmaps(docs)).collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect() if r["doc_id"] is not None}
    expected = slow_lines(texts.items())
    assert len(kept) == docs.count()
    for r in kept:
        if r["doc_id"] is not None:
            digest = hashlib.sha256((r["text"] or "").encode()).hexdigest()
            assert (r["n_lines"], r["n_dropped"], digest) == expected[r["doc_id"]]
    return expected


@pytest.mark.parametrize("partitions", ["3", "40"])
def test_repeated_lines(spark, documents, partitions):
    rng = random.Random(9)
    common = [f"  Line number {i} that some documents share\t" for i in range(30)]
    rows = []
    for i in range(300):  # the first line is in every document, so it spans many ranges
        own = [common[0]] + [rng.choice(common) for _ in range(rng.randrange(6))] + [f"own line of document {i}, and more", "", "short"]
        rng.shuffle(own)
        rows.append((i, "\n".join(x.upper() if rng.random() < 0.2 else x for x in own)))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        expected = check_lines(documents(rows))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sum(e[1] for e in expected.values()) > 300


def test_lines_with_odd_rows(odd_documents, documents):
    check_lines(odd_documents)
    assert line_dedup.line_keep_bitmaps(documents([])).count() == 0


def test_code_points_not_bytes_make_a_line_long_enough(documents):
    nineteen, twenty = "é" * 19, "é" * 20
    expected = check_lines(documents([(i, f"{nineteen}\n{twenty}") for i in range(4)]))
    assert [expected[i][1] for i in range(4)] == [1, 1, 1, 0]


def check_vectors(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(4)
    got = {r["vec_id"]: r for r in vector_links.vector_links(table).collect()}
    usable = {}
    for i, v, label in rows:
        if label is not None and v and None not in v and np.isfinite(v).all() and any(v):
            x = np.array(v, np.float32).astype(float)
            usable[i] = (label, x / np.linalg.norm(x))
    links = [(a, b) for a, (la, x) in usable.items() for b, (lb, y) in usable.items()
             if a < b and la == lb and len(x) == len(y) and x @ y >= 0.93]
    root = components([r[0] for r in rows], links)
    for i, _, _ in rows:
        n = sum(i in link for link in links)
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (n, root[i], root[i] == i)
    return links


def test_vector_links(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "SLICE", 50)
    rng = np.random.default_rng(2)
    rows = []
    for group in range(60):
        center = rng.normal(size=32)
        for _ in range(5):
            rows.append((len(rows), (center + rng.normal(size=32) * rng.choice([0, 0.1, 0.2])).tolist(), group % 2))
    assert len(check_vectors(spark, rows)) > 100


def test_vectors_that_cannot_be_compared(spark):
    v = [1.0, 2.0, 3.0]
    rows = [(1, v, 1), (2, v, 1), (3, v, None), (4, None, 1), (5, [], 1), (6, [0.0] * 3, 1), (7, [1.0, None, 2.0], 1),
            (8, [float("nan"), 1.0, 1.0], 1), (9, [float("inf"), 1.0, 1.0], 1), (10, [1.0, 2.0], 1), (11, v, 2),
            (12, [1e-30, 2e-30, 3e-30], 1)]
    check_vectors(spark, rows)
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_links.vector_links(empty).count() == 0


def test_count_needed_for_the_wanted_recall():
    needed = vector_links.needed_collisions(16, 2.0, 0.999)
    rng = np.random.default_rng(0)
    hits = (np.abs(rng.normal(size=(200_000, 16))) <= 2).sum(axis=1)
    assert (hits >= needed).mean() >= 0.998 > (hits >= needed + 2).mean()
