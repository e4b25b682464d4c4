"""Topics of texts: sets of words that tend to occur together, learned without labels.

This is latent Dirichlet allocation, fitted by expectation maximisation. In every iteration the tasks
divide each text's words among the topics, and Spark adds up what every word gives to each topic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from textlab.session import write_table

TOPICS = 20
VOCABULARY = 20_000  # commonest words the topics are made of; bounds the model's size
ITERATIONS = 50
SEED = 2018
ROUNDS, LAST_ROUNDS = 20, 100  # of dividing a text's words: while topics are learned, and for the result
CHUNK = 1 << 14  # words of texts that are worked on at once, so that they stay in the processor's cache
UNIT = 1 << 20  # parts of a word's occurrence; sums of whole parts don't depend on their order


@dataclass(frozen=True)
class Topics:
    """A fitted topic model: its words, and the weights of each of them in all topics."""
    vocabulary: list[str]
    weights: np.ndarray
    words: str

    def heaviest_words(self, many: int = 10) -> DataFrame:
        """``topic, place, word, weight``: each topic's heaviest words. All weights of a topic sum to 1."""
        order = np.argsort(-self.weights, axis=0, kind="stable")[:many]
        rows = [(topic, place, self.vocabulary[i], float(self.weights[i, topic]))
                for topic in range(self.weights.shape[1]) for place, i in enumerate(order[:, topic], 1)]
        return SparkSession.active().createDataFrame(rows, "topic int, place int, word string, weight double")


def _count_terms(words: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, term and count of every different word that the vocabulary has, text by text."""
    terms = pc.index_in(words.flatten(), value_set=vocabulary)
    known = terms.is_valid().to_numpy(zero_copy_only=False)
    own = pc.list_parent_indices(words).to_numpy()[known].astype(np.int64)
    both, counts = np.unique(own * len(vocabulary) + terms.drop_null().to_numpy(), return_counts=True)
    return both // len(vocabulary), both % len(vocabulary), counts


def _divide(own: np.ndarray, terms: np.ndarray, counts: np.ndarray, weights: np.ndarray,
            rounds: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``texts, shares, terms, given``: the topics' shares of some texts, and what each of their terms gives to each topic.

    Texts with as many terms are worked on together. Every text starts from equal shares and has the same
    number of rounds, so equal texts get equal shares.
    """
    first = np.flatnonzero(np.diff(own, prepend=-1))
    sizes = np.diff(first, append=len(own))
    order, topics = np.argsort(sizes, kind="stable"), weights.shape[1]
    for same in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
        size = sizes[same[0]] if len(same) else 1
        for texts in (same[i:i + CHUNK // size + 1] for i in range(0, len(same), CHUNK // size + 1)):
            places = first[texts, None] + np.arange(size)
            likely, many = weights[terms[places]], counts[places][:, None].astype(float)
            shares = np.full((len(texts), 1, topics), 1 / topics)
            for _ in range(rounds):
                per_weight = many / (likely @ shares.transpose(0, 2, 1)).transpose(0, 2, 1)
                before, shares = shares, shares * (per_weight @ likely) + 1 / topics
                shares /= shares.sum(axis=2, keepdims=True)
            yield own[first[texts]], shares[:, 0], terms[places], likely * before * per_weight.transpose(0, 2, 1)


def fit_topics(docs: DataFrame, topics: int = TOPICS, words: str = "words", vocabulary: int = VOCABULARY,
               iterations: int = ITERATIONS) -> Topics | None:
    """Learn ``topics`` topics from an array column of words; None if there are no words.

    Every document counts in every iteration. ``docs`` should be a written table.
    """
    context = docs.sparkSession.sparkContext
    occurrences = docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    terms = [r["word"] for r in occurrences.orderBy(F.desc("n"), "word").limit(vocabulary).collect()]
    if not terms:
        return None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [x.astype(np.int32).tobytes() for x in _count_terms(batch.column(0), pa.array(terms))]
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in columns], ["own", "terms", "counts"])

    # Small tables are dealt out too, since the work is in the iterations. Every row holds many texts.
    texts = write_table(docs.select(words).repartition(4 * context.defaultParallelism)
                            .mapInArrow(count, "own binary, terms binary, counts binary"), "term-counts").rdd

    def learn(weights: np.ndarray) -> np.ndarray:
        """How often each term was given to each topic, over all texts."""
        sent = context.broadcast(weights)

        def give(rows: Iterator[Row]) -> Iterator[np.ndarray]:
            total = np.zeros(len(terms) * topics)
            for row in rows:
                for _, _, of, given in _divide(*(np.frombuffer(x, np.int32) for x in row), sent.value, ROUNDS):
                    places = of[..., None].astype(np.int64) * topics + np.arange(topics)
                    np.add.at(total, places.ravel(), np.rint(given * UNIT).ravel())
            yield total.astype(np.int64)

        total = texts.mapPartitions(give).treeReduce(np.add)
        sent.destroy()
        return total.reshape(-1, topics) / UNIT

    weights = np.random.default_rng(SEED).gamma(100, 1 / 100, (len(terms), topics))
    for _ in range(iterations):
        weights = learn(weights / weights.sum(axis=0)) + 1 / topics
    return Topics(terms, weights / weights.sum(axis=0), words)


def main_topics(docs: DataFrame, fitted: Topics) -> DataFrame:
    """``docs`` with ``topic``, the one with the largest share (the smallest number on ties), and its ``share``.

    Shares are rounded to six digits. A document with none of the model's words has equal shares of all topics.
    """
    sent = docs.sparkSession.sparkContext.broadcast((fitted.vocabulary, fitted.weights))

    @F.arrow_udf("struct<topic: int, share: double>")
    def main(texts: pa.Array) -> pa.Array:
        vocabulary, weights = sent.value
        equal = 1 / weights.shape[1]
        topic, share = np.zeros(len(texts), np.int32), np.full(len(texts), equal)
        for own, shares, _, _ in _divide(*_count_terms(texts, pa.array(vocabulary)), weights, LAST_ROUNDS):
            shares = np.round(shares, 6)
            topic[own], share[own] = shares.argmax(axis=1), np.maximum(shares.max(axis=1), equal)
        return pa.StructArray.from_arrays([pa.array(topic), pa.array(share)], ["topic", "share"])

    return docs.withColumn("_main", main(fitted.words)).select(*docs.columns, "_main.topic", "_main.share")
