"""Finding benchmark items inside training documents.

Every benchmark item has a SimHash fingerprint, and so has every stretch of a document that is as
long as an item. A multi-index over blocks of the fingerprint returns every item within the radius
of a stretch: two fingerprints that differ in at most ``radius`` bits differ in at most
``radius // blocks`` bits in one of the blocks. The candidates are then compared exactly by their
word shingles, each weighted by how often it occurs.

Only stretches that share a shingle with some item are fingerprinted; others cannot be similar.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlab.llm.words import each, plain_words
from textlab.session import write_table

BITS, BLOCK = 64, 16
RADIUS = 15  # so one of the four blocks differs in three bits at most
MIX = np.uint64(0x9E3779B97F4A7C15)


def _word_hash(word: bytes) -> int:
    return zlib.crc32(word) | 1 << 32


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    """64-bit hashes of every ``size`` words in a row (fewer words: the whole text as one)."""
    size = max(1, min(size, len(words)))
    value = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for i in range(size):
        value = (value ^ words[i:i + len(value)]) * MIX
        value ^= value >> np.uint64(29)
    return value


def _bits(hashes: np.ndarray) -> np.ndarray:
    """One row of +1 and -1 per hash."""
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 0, axis=1).view(np.uint64).ravel()


class LeakIndex:
    """The benchmark's items with their shingles, fingerprints and block index."""

    def __init__(self, items: list[tuple[int, str]], lengths: tuple[int, ...] = (), shingle: int = 5,
                 similarity: float = 0.8, radius: int = RADIUS):
        """``lengths``: further stretches to compare the items with, in words."""
        self.shingle, self.similarity, self.radius = shingle, similarity, radius
        self.ids, self.sizes, self.counts, prints = [], [], [], []
        self.vocabulary: dict[bytes, int] = {}
        for item, text in items:
            words = plain_words((text or "").lower().encode())
            if not words:
                continue
            self.vocabulary.update((w, _word_hash(w)) for w in words)
            hashes = _shingles(np.array([_word_hash(w) for w in words], np.uint64), shingle)
            self.ids.append(item)
            self.sizes.append(len(words))
            self.counts.append(Counter(hashes.tolist()))
            prints.append(_fingerprints(_bits(hashes).sum(axis=0)[None])[0])
        self.prints = np.array(prints, np.uint64)
        self.totals = np.array([c.total() for c in self.counts], np.int64)
        self.known = np.unique(np.array([h for c in self.counts for h in c], np.uint64))
        self.low_bits = np.zeros(1 << max(16, len(self.known).bit_length() + 4), bool)
        self.low_bits[(self.known & np.uint64(len(self.low_bits) - 1)).astype(np.int64)] = True
        #: Shingles in a stretch of each item length; items shorter than a shingle are one.
        own = np.unique(self.totals)
        more = np.unique([max(1, n - shingle + 1) for n in lengths]).astype(np.int64)
        close = np.minimum(more[:, None], own) >= similarity * np.maximum(more[:, None], own)
        self.widths = np.union1d(own, more[close.any(axis=1)])
        self.short = sorted({n for n in self.sizes if n < shingle})
        near = np.flatnonzero(np.bitwise_count(np.arange(1 << BLOCK)) <= radius // (BITS // BLOCK)).astype(np.uint64)
        # For each block: the items of every value within the block's share of the radius, by value.
        self.blocks = []
        for shift in range(0, BITS, BLOCK):
            own = self.prints >> np.uint64(shift) & np.uint64((1 << BLOCK) - 1)
            values = (own[:, None] ^ near).ravel().astype(np.int64)
            order = np.argsort(values, kind="stable")
            first = np.searchsorted(values[order], np.arange((1 << BLOCK) + 1))
            self.blocks.append((first, order // len(near)))

    def near_items(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``stretch, item`` of every pair of fingerprints within the radius."""
        pairs = []
        for shift, (first, items) in zip(range(0, BITS, BLOCK), self.blocks):
            value = (prints >> np.uint64(shift) & np.uint64((1 << BLOCK) - 1)).astype(np.int64)
            many = first[value + 1] - first[value]
            at = np.repeat(np.arange(len(prints)), many)
            within = np.arange(len(at)) - np.repeat(np.cumsum(many) - many, many)
            item = items[np.repeat(first[value], many) + within]
            close = np.bitwise_count(prints[at] ^ self.prints[item]) <= self.radius
            pairs.append(at[close] * len(self.prints) + item[close])
        found = np.unique(np.concatenate(pairs))
        return found // len(self.prints), found % len(self.prints)

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        """Which hashes are shingles of some item. A table of their low bits rules out most others."""
        out = self.low_bits[(hashes & np.uint64(len(self.low_bits) - 1)).astype(np.int64)]
        maybe = np.flatnonzero(out)
        at = np.minimum(np.searchsorted(self.known, hashes[maybe]), len(self.known) - 1)
        out[maybe] = self.known[at] == hashes[maybe]
        return out

    def leaks(self, text: str) -> dict[int, tuple[float, int]]:
        """``item id -> (similarity, first word)`` of the most similar stretch, for items that leak."""
        found: dict[int, tuple[float, int]] = {}
        tokens = plain_words(text.lower().encode())
        words = np.fromiter(map(self.vocabulary.get, tokens, repeat(0)), np.uint64, len(tokens))
        sizes = [self.shingle, *self.short]
        for size in sizes:
            if len(words) < size:
                continue
            hashes = _shingles(words, size)
            hits = np.flatnonzero(self._known(hashes))
            if not len(hits):
                continue
            widths = self.widths if size == self.shingle else [1]
            reach = int(max(widths))
            for group in np.split(hits, np.flatnonzero(np.diff(hits) > reach) + 1):
                low, high = max(0, int(group[0]) - reach + 1), min(len(hashes), int(group[-1]) + reach)
                near = words[low:high + size - 1].copy()
                # Unknown words need their own hashes here: equal ones would all push a fingerprint the same way.
                unknown = np.flatnonzero(near == 0)
                near[unknown] = [_word_hash(tokens[low + i]) for i in unknown.tolist()]
                self._search(_shingles(near, size), low, widths, found)
        return found

    def _search(self, hashes: np.ndarray, low: int, widths, found: dict) -> None:
        known = np.r_[0, np.cumsum(self._known(hashes))]
        sums = np.vstack([np.zeros((1, BITS), np.int32), np.cumsum(_bits(hashes), axis=0)])
        # A document shorter than an item is one stretch as a whole.
        for width in sorted({*widths, min(len(hashes), int(max(widths)))}):
            if width > len(hashes):
                break
            # A stretch needs this many shingles of an item to be similar enough to it.
            start = np.flatnonzero(known[width:] - known[:-width] >= self.similarity * width)
            if not len(start):
                continue
            at, item = self.near_items(_fingerprints(sums[start + width] - sums[start]))
            size = self.totals[item]
            # No stretch shares more than this with the item, so the likeliest come first.
            shared = np.minimum(known[start[at] + width] - known[start[at]], size)
            bound = shared / (width + size - shared)
            for k in np.argsort(-bound, kind="stable"):
                best = found.get(self.ids[item[k]], (0.0, 0))[0]
                if bound[k] < self.similarity or bound[k] <= best:
                    continue
                first = int(start[at[k]])
                stretch, wanted = Counter(hashes[first:first + width].tolist()), self.counts[item[k]]
                similarity = (stretch & wanted).total() / (stretch | wanted).total()
                if similarity >= self.similarity and similarity > best:
                    found[self.ids[item[k]]] = (similarity, low + first)


@lru_cache(maxsize=1)
def _leak_index(items: tuple[tuple[int, str], ...], lengths: tuple[int, ...], shingle: int,
                similarity: float) -> LeakIndex:
    """One index per process, however many tasks it runs."""
    return LeakIndex(items, lengths, shingle, similarity)


def _item_lengths(benchmark: DataFrame) -> tuple[int, ...]:
    """The distinct numbers of words in the benchmark's items."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = {len(plain_words((text or "").lower().encode())) for text in each(batch.column(0))} - {0}
            yield pa.RecordBatch.from_arrays([pa.array(sorted(lengths), pa.int64())], ["n"])

    return tuple(sorted(r["n"] for r in benchmark.select("text").mapInArrow(count, "n long").distinct().collect()))


def _slices(benchmark: DataFrame, max_items: int, max_chars: int) -> Iterator[tuple[tuple[int, str], ...]]:
    """The benchmark's items in slices of bounded size; rows with the same id stay together."""
    part, chars = [], 0
    for item, text in benchmark.select("item_id", "text").orderBy("item_id").toLocalIterator():
        size = len(text or "")
        if part and item != part[-1][0] and (len(part) >= max_items or chars + size > max_chars):
            yield tuple(part)
            part, chars = [], 0
        part.append((item, text))
        chars += size
    yield tuple(part)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, shingle: int = 5, similarity: float = 0.8,
                    key: str = "doc_id", text: str = "text", max_items: int = 10_000,
                    max_chars: int = 4_000_000) -> DataFrame:
    """``doc_id, item_id, similarity, first_word`` for every benchmark item found in a document.

    Similarity is the weighted Jaccard similarity of word shingles between the item and the best
    stretch of an item's length, or the whole document if it is shorter; of equally similar stretches the
    shortest counts, then the one most of whose shingles some item holds. Case and punctuation don't count. Null and empty texts hold nothing. The
    benchmark is sent to every task in slices of about ``max_items`` items and ``max_chars`` characters
    at most, and the documents are read once for each.
    """
    lengths = _item_lengths(benchmark)  # of all items, so that the slices don't change what is found
    source = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))

    def find(items: tuple[tuple[int, str], ...]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = _leak_index(items, lengths, shingle, similarity)
            for batch in batches:
                rows = [(doc, item, *best) for doc, body in zip(each(batch.column(0)), each(batch.column(1)))
                        if body and index.ids for item, best in index.leaks(body).items()]
                columns = list(zip(*rows)) or [[]] * 4
                types = [pa.int64(), pa.int64(), pa.float64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                                 ["doc_id", "item_id", "similarity", "first_word"])

        return source.mapInArrow(run, "doc_id long, item_id long, similarity double, first_word long")

    # Written one by one, so that only one slice is held at a time.
    return reduce(DataFrame.union, [write_table(find(items), "benchmark-leaks")
                                    for items in _slices(benchmark, max_items, max_chars)])
