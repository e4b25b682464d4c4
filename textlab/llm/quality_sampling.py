"""Choosing training documents by importance resampling.

Two generative models over hashed word n-grams are counted: one of target text (documents labelled
good), one of all raw text. A document's importance weight is the ratio of its probabilities under
the two. Documents are then sampled without replacement by Gumbel top-k: each log weight, times
``SHARPNESS``, gets Gumbel noise and the k largest sums stay. So a document is drawn in proportion to
that power of its weight.

An n-gram counts once per document, however often it occurs, so long documents weigh no more than
short ones. Ratios near one are taken as one: they only say how common the n-gram is. Documents of
equal priority at the cut all stay.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlab.llm.words import MARKS, each, plain_words
from textlab.operators.ranking import kth_smallest
from textlab.session import write_table

BUCKETS = 1 << 18  # for words and marks; pairs of words have as many of their own
ALL_BUCKETS = 2 * BUCKETS
# Documents added to every bucket on both sides, so rare n-grams say little; most pairs are rare.
PRIOR, PAIR_PRIOR = 3.0, 8.0
SLACK = 0.7  # log ratios up to this size count as none; with PRIOR, best on held-out labelled documents
SHARPNESS = 4.0  # how much more the log weight counts than the noise

LONGEST_RUN = 8  # repeats of a word told apart
PAIR = np.uint64(0x9E3779B97F4A7C15)  # mixes the hashes of two neighbours


class _Hashes(dict):
    """CRC-32 of common tokens, remembered."""

    def __missing__(self, token: bytes) -> int:
        value = zlib.crc32(token)
        if len(token) <= 32:
            if len(self) >= 100_000:
                self.clear()
            self[token] = value
        return value


_hashes = _Hashes()


def _hashed(tokens: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_hashes.__getitem__, tokens), np.uint64, len(tokens))


def document_buckets(text: str | None) -> np.ndarray:
    """Distinct buckets of the text's n-grams, ascending.

    These are its words, where a word repeated in a row reads as the length of the run so far, single
    and neighbouring runs of punctuation marks, and pairs of different words next to each other.
    """
    data = (text or "").lower().encode()
    words, marks = _hashed(plain_words(data)), _hashed(MARKS.findall(data))
    phrases = (words[:-1] * PAIR + words[1:])[words[:-1] != words[1:]]
    if len(words):
        at = np.arange(len(words))
        new = np.r_[True, words[1:] != words[:-1]]
        run = at - np.maximum.accumulate(np.where(new, at, 0))
        words = np.where(new, words, np.minimum(run, LONGEST_RUN).astype(np.uint64))
    mixed = np.concatenate([phrases, words, marks + np.uint64(1 << 32), marks[:-1] * PAIR + marks[1:]])
    buckets = (mixed * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int32)
    buckets[:len(phrases)] += BUCKETS
    buckets.sort()
    return buckets[np.r_[True, buckets[1:] != buckets[:-1]]] if len(buckets) else buckets


def log_ratios(target: np.ndarray, raw: np.ndarray, n_target: int, n_raw: int,
               prior: float | np.ndarray = PRIOR) -> np.ndarray:
    """Log of the ratio of each bucket's share in target and raw documents, shrunk towards none."""
    if not n_target or not n_raw:
        return np.zeros(len(raw), np.float32)
    expected = raw * (n_target / n_raw)
    ratio = np.log((target + prior) / (expected + prior))
    return (np.sign(ratio) * np.maximum(np.abs(ratio) - SLACK, 0)).astype(np.float32)


def gumbel_noise(ids: np.ndarray, seed: int = 0) -> np.ndarray:
    """Standard Gumbel noise fixed by each id, so that a repeated task draws the same."""
    x = ids.astype(np.uint64) + np.uint64(seed) * np.uint64(0x632BE59BD9B4E019) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    uniform = ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(np.float64) / (1 << 53)
    return -np.log(-np.log(uniform + 2.0 ** -54))


def fit_importance(docs: DataFrame, is_target: Column, text: str = "text") -> np.ndarray:
    """Log ratio per bucket, counted over all rows of ``docs`` and over those with ``is_target``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros((2, ALL_BUCKETS + 1), np.int64)  # the last: documents
        for batch in batches:
            for body, wanted in zip(each(batch.column(0)), each(batch.column(1))):
                buckets = np.append(document_buckets(body), ALL_BUCKETS)
                raw[buckets] += 1
                if wanted:
                    target[buckets] += 1
        _hashes.clear()  # the process goes on to other tasks
        at = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(raw[at]), pa.array(target[at])],
                                         ["bucket", "raw", "target"])

    counts = (docs.select(F.col(text).cast("string").alias("text"), F.coalesce(is_target, F.lit(False)).alias("wanted"))
                  .mapInArrow(count, "bucket int, raw long, target long")
                  .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow())
    raw, target = np.zeros((2, ALL_BUCKETS + 1))
    at = counts.column("bucket").to_numpy()
    raw[at], target[at] = counts.column("raw").to_numpy(), counts.column("target").to_numpy()
    return log_ratios(target[:-1], raw[:-1], int(target[-1]), int(raw[-1]), np.repeat([PRIOR, PAIR_PRIOR], BUCKETS))


def target_ids(labels: DataFrame, rows: int = 20_000, key: str = "doc_id") -> DataFrame:
    """Ids of about ``rows`` documents at most, picked by hash, labelled of good quality and not toxic."""
    good = labels.filter("quality = 1 and toxic = 0").select(F.col(key).cast("long").alias("doc_id"))
    good = good.filter("doc_id is not null")
    share = min(1.0, rows / max(good.count(), 1))
    return good.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))).distinct()


def importance(docs: DataFrame, ratios: np.ndarray, key: str = "doc_id", text: str = "text",
               at_least: float | None = None) -> DataFrame:
    """The rows of ``docs`` with ``log_weight`` and ``priority``, the noisy weight that decides.

    With ``at_least``, only rows of that priority or more, and only the columns of ``docs``.
    """
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    added = [] if at_least is not None else ["log_weight double", "priority double"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = each(batch.column(batch.num_columns - 1))
            weight = np.array([ratios[document_buckets(t)].sum(dtype=np.float64) for t in texts])
            ids = batch.column(batch.num_columns - 2).to_numpy(zero_copy_only=False)
            priority = SHARPNESS * weight + gumbel_noise(ids)
            own = batch.select(range(batch.num_columns - 2))
            if at_least is not None:
                yield own.filter(pa.array(priority >= at_least))
            else:
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(weight), pa.array(priority)],
                                                 [*own.schema.names, "log_weight", "priority"])
        _hashes.clear()

    source = docs.select("*", F.xxhash64(F.col(key)).alias("importance_noise_id"),
                         F.col(text).cast("string").alias("importance_text"))
    return source.mapInArrow(run, ", ".join([*fields, *added]))


@dataclass
class ImportanceSample:
    """What decides about a document: the models' log ratios and the lowest priority that stays."""

    ratios: np.ndarray
    at_least: float
    scores: DataFrame  # doc_id, log_weight, priority of every document


def importance_sample(docs: DataFrame, labels: DataFrame, like_target: float = 0.995, target_rows: int = 20_000,
                      key: str = "doc_id", text: str = "text") -> ImportanceSample:
    """Fits the models and draws the sample.

    The sample has as many documents as weigh no less than a share ``like_target`` of the target
    documents does. The target model reads at most about ``target_rows`` labelled documents, so their
    ids can be sent to every task; the raw model reads all documents. Null and empty texts weigh
    nothing either way and stay. Without target documents all documents stay.
    """
    targets = F.broadcast(target_ids(labels, target_rows).withColumnRenamed("doc_id", "target_id"))
    marked = (docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
                  .join(targets, F.col("doc_id") == F.col("target_id"), "left")
                  .select("doc_id", "text", F.col("target_id").isNotNull().alias("target")))
    ratios = fit_importance(marked, F.col("target"))
    bare = marked.select("doc_id", "target", "text")
    scores = write_table(importance(bare, ratios).drop("text"), "importance-scores")
    lowest = scores.filter("target").approxQuantile("log_weight", [1 - like_target], 0.0005)
    wanted = scores.filter(F.col("log_weight") >= lowest[0]).count() if lowest else 0
    at_least = -np.inf
    if wanted:
        total = scores.count()
        rank = docs.sparkSession.createDataFrame([(0, total - wanted + 1)], "part int, k long")
        found = kth_smallest(scores.select(F.lit(0).alias("part"), "priority"), ["part"], "priority", rank).first()
        at_least = found["priority"]
    return ImportanceSample(ratios, at_least, scores.select("doc_id", "log_weight", "priority"))


def sampled_documents(docs: DataFrame, sample: ImportanceSample, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that the sample keeps, unchanged."""
    return importance(docs, sample.ratios, key, text, sample.at_least)
