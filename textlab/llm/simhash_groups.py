"""Near-duplicate documents by SimHash, searched with BK-trees.

A document's fingerprint has 64 bits, each the majority of that bit over the XXH64 hashes of its
word shingles. Documents link when their fingerprints differ in at most ``radius`` bits, and
linked documents form groups.

Distinct fingerprints are dealt to shards. With ``radius + 2`` bit blocks, two fingerprints within
the radius agree in at least two whole blocks, so a shard for each pair of blocks and their value
brings every such pair together. Each shard holds a BK-tree, whose children are keyed by their
Hamming distance to the parent; a search follows only the edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlab.llm.grouping import smallest_reachable
from textlab.llm.words import each
from textlab.operators.components import connected_components
from textlab.session import write_table

BITS = 64
SLICE = 8192  # fingerprints of one tree; larger shards are cut into slices
FRONTIER = 1 << 20  # (query, node) pairs held at once while searching


def fingerprint(text: bytes, words: int = 3) -> int:
    """64-bit majority fingerprint of ``text`` as a signed integer; 0 without any word."""
    tokens = text.lower().split()  # on bytes: only A-Z and the six ASCII blanks
    if not tokens:
        return 0
    if len(tokens) < words:
        shingles = [b" ".join(tokens)]
    else:
        shingles = list(map(b" ".join, zip(*(tokens[i:] for i in range(words)))))
    set_bits = np.zeros(BITS, np.int64)
    digest = partial(xxhash.xxh64_digest, seed=42)
    for at in range(0, len(shingles), 1 << 15):
        part = b"".join(map(digest, shingles[at:at + (1 << 15)]))
        bits = np.unpackbits(np.frombuffer(part, np.uint8)).reshape(-1, BITS)
        set_bits += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * set_bits > len(shingles)).view(">i8")[0])


def fingerprints(docs: DataFrame, words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, fp`` for every row; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t or b"", words) for t in each(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fp"])

    source = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return source.mapInArrow(run, "doc_id long, fp long")


class BKForest:
    """One BK-tree per group of distinct fingerprints, held in arrays and built level by level."""

    def __init__(self, group: np.ndarray, value: np.ndarray):
        """``group`` must be sorted."""
        n = len(value)
        self.value = value
        first = np.r_[True, group[1:] != group[:-1]] if n else np.zeros(0, bool)
        self.group, self.root = group[first], np.flatnonzero(first)
        edge = np.full(n, -1, np.int64)  # parent * (BITS + 1) + distance to the parent
        waiting = np.flatnonzero(~first)
        parent = np.repeat(self.root, np.diff(np.r_[self.root, n]))[waiting]
        while len(waiting):
            slot = parent * (BITS + 1) + np.bitwise_count(value[waiting] ^ value[parent])
            _, at, back = np.unique(slot, return_index=True, return_inverse=True)
            edge[waiting[at]] = slot[at]
            parent = waiting[at][back]
            rest = np.ones(len(waiting), bool)
            rest[at] = False
            waiting, parent = waiting[rest], parent[rest]
        self.node = np.argsort(edge, kind="stable")
        self.edge = edge[self.node]

    def search(self, group: np.ndarray, value: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs ``(query, node)`` of the same group that differ in at most ``radius`` bits."""
        at = np.searchsorted(self.group, group)
        query = np.flatnonzero((at < len(self.group)) & (self.group[np.minimum(at, len(self.group) - 1)] == group))
        node = self.root[at[query]]
        found = []
        while len(query):
            far = np.bitwise_count(value[query] ^ self.value[node]).astype(np.int64)
            hit = far <= radius
            found.append((query[hit], node[hit]))
            low = np.searchsorted(self.edge, node * (BITS + 1) + np.maximum(far - radius, 0))
            high = np.searchsorted(self.edge, node * (BITS + 1) + np.minimum(far + radius, BITS), side="right")
            many = high - low
            query = np.repeat(query, many)
            within = np.arange(len(query)) - np.repeat(np.cumsum(many) - many, many)
            node = self.node[np.repeat(low, many) + within]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return tuple(np.concatenate(x) for x in zip(*found))


def _shard_links(shard: np.ndarray, side: np.ndarray, fp: np.ndarray, rep: np.ndarray,
                 radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the near fingerprints of each shard, one fewer than its members at most."""
    value = fp.view(np.uint64)
    tree = side != 1  # 0: in the tree, 1: query only, 2: both
    members = np.flatnonzero(tree)
    queries = np.flatnonzero(side != 0)
    forest = BKForest(shard[members], value[members])
    low = np.searchsorted(shard[members], shard[queries])
    size = np.searchsorted(shard[members], shard[queries], side="right") - low
    label = np.arange(len(fp))
    part = np.cumsum(size) // FRONTIER
    for cut in np.split(np.arange(len(queries)), np.flatnonzero(np.diff(part)) + 1):
        q = queries[cut]
        a, b = forest.search(shard[q], value[q], radius)
        a, b = q[a], members[b]
        label = smallest_reachable(label, a[a != b], b[a != b])
    linked = label != np.arange(len(fp))
    return rep[linked], rep[label[linked]]


def near_links(fps: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``src, dst`` between the ids in ``rep`` that connect all fingerprints within ``radius``.

    ``fps`` holds distinct fingerprints ``fp`` with a ``rep`` each. Within a shard only a spanning
    set of links is returned, never every pair.
    """
    blocks = radius + 2
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    keys = []
    for i, (a, b) in enumerate(combinations(masks, 2)):
        mask = a | b
        keys.append(F.struct(F.lit(i).alias("pair"),
                             F.col("fp").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)).alias("bits")))
    dealt = fps.select("fp", "rep", F.explode(F.array(*keys)).alias("shard"))
    sizes = dealt.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    slices = F.ceil(F.col("n") / SLICE).cast("int")
    own = F.pmod(F.xxhash64("fp"), slices).cast("int")
    # Every slice meets every other once: the earlier one is the tree, the later one asks.
    meets = F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("other")
    tasks = (dealt.join(sizes, "shard").withColumn("slices", slices).withColumn("own", own)
                  .select("shard", "fp", "rep", "own", meets)
                  .select(F.xxhash64("shard.pair", "shard.bits", F.least("own", "other"),
                                     F.greatest("own", "other")).alias("task"),
                          F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0)
                          .otherwise(1).cast("int").alias("side"), "fp", "rep"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def emit(cols):
            a, b = _shard_links(*cols, radius)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["src", "dst"])

        held = None
        for batch in batches:
            cols = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            held = cols if held is None else [np.concatenate(x) for x in zip(held, cols)]
            # Whole shards only: the last one may go on in the next batch.
            cut = np.searchsorted(held[0], held[0][-1]) if len(held[0]) else 0
            if cut:
                yield emit([c[:cut] for c in held])
                held = [c[cut:] for c in held]
        if held is not None and len(held[0]):
            yield emit(held)

    return (tasks.repartition("task").sortWithinPartitions("task", "side", "fp")
                 .mapInArrow(run, "src long, dst long"))


def simhash_groups(docs: DataFrame, words: int = 3, radius: int = 3, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``doc_id, fp, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that links of at most ``radius`` bits can reach, the
    document itself included. Null and blank texts have fingerprint 0 and link like any other.
    A row without an id has no component. Repeated rows each get their own result row.
    """
    marked = write_table(fingerprints(docs, words, key, text), "fingerprints")
    distinct = write_table(marked.groupBy("fp").agg(F.min("doc_id").alias("rep")).filter("rep is not null"),
                           "distinct-fingerprints")
    groups = connected_components(near_links(distinct, radius)) if radius else None
    if groups is None:
        labelled = distinct.select("fp", F.col("rep").alias("component_id"))
    else:
        labelled = (distinct.join(groups.withColumnRenamed("node", "rep"), "rep", "left")
                            .select("fp", F.coalesce("component", "rep").alias("component_id")))
    # Written first, so that the join below can split a fingerprint that very many copies share.
    labelled = write_table(labelled, "fingerprint-groups")
    return (marked.join(labelled, "fp", "left")
                  .select("doc_id", "fp", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))


def hex_fingerprint(fp: str = "fp") -> F.Column:
    """The fingerprint as 16 lower-case hex digits."""
    return F.lpad(F.lower(F.hex(fp)), 16, "0")
