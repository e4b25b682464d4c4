"""Scoring texts with a subword lattice model.

A word's probability sums over every way to cut it into pieces of an existing vocabulary, each cut
weighing the product of its pieces' probabilities. The forward recursion adds these up in log space
from left to right. The pieces' probabilities start from the vocabulary's order and are fitted to the
running words of the training texts by expectation-maximisation over the same lattice.

Texts are indexed block by block: a block keeps its documents as word numbers and each distinct word
once. Counting, fitting and scoring then work on distinct words, and a word as common as "the" is
sent once per block, never once per occurrence.
"""

from __future__ import annotations

import math
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlab.llm.token_ids import RANKS, read_ranks
from textlab.llm.words import each
from textlab.session import write_table

BLOCK_BYTES = 16 << 20  # text indexed together
FITS = 3  # rounds of expectation-maximisation over the training words
SMALLEST = 0.01  # expected count that every piece has at least


class Lattice:
    """Forward recursion over the cuts of one word after another; sorted words share their prefixes."""

    def __init__(self, pieces: dict[bytes, float]):
        """``pieces``: natural log of each piece's probability; single bytes must be among them."""
        # Every ending of a piece, None where it is no piece itself: tells how far back to look.
        self._arcs: dict[bytes, float | None] = {p[i:]: None for p in pieces for i in range(len(p))}
        self._arcs.update(pieces)
        self._text, self._forward = b"", [0.0]
        #: For each end: the pieces that end there as ``(start, piece, share of the weight)``.
        self._endings: list[list[tuple[int, bytes, float]]] = [[]]

    def log_probability(self, word: bytes) -> float:
        """Natural log of the summed weight of all cuts of ``word``."""
        text, last, forward, arcs, endings = b" " + word, self._text, self._forward, self._arcs, self._endings
        same, most = 0, min(len(text), len(last))
        while same < most and text[same] == last[same]:
            same += 1
        del forward[same + 1:], endings[same + 1:]
        for end in range(same + 1, len(text) + 1):
            terms, found = [], []
            for start in range(end - 1, -1, -1):
                piece = text[start:end]
                try:
                    score = arcs[piece]
                except KeyError:
                    break
                if score is not None:
                    terms.append(forward[start] + score)
                    found.append((start, piece))
            if len(terms) == 1:
                forward.append(terms[0])
                endings.append([(*found[0], 1.0)])
                continue
            top = max(terms)
            weights = [math.exp(t - top) for t in terms]
            total = sum(weights)
            forward.append(top + math.log(total))
            endings.append([(start, piece, w / total) for (start, piece), w in zip(found, weights)])
        self._text = text
        return forward[-1]

    def add_expected(self, word: bytes, counts: dict[bytes, float], times: int = 1) -> None:
        """Adds how often each piece is expected in ``times`` occurrences of ``word`` to ``counts``."""
        self.log_probability(word)
        endings = self._endings
        passing = [0.0] * len(endings)  # probability that a cut falls here
        passing[-1] = 1.0
        for end in range(len(endings) - 1, 0, -1):
            weight = passing[end]
            if weight < 1e-9:
                continue
            for start, piece, share in endings[end]:
                share *= weight
                passing[start] += share
                counts[piece] += share * times


def starting_pieces(tokenizer_dir: str) -> dict[bytes, float]:
    """Log probabilities of the vocabulary's lower-case pieces, falling with their rank."""
    def usable(piece: bytes) -> bool:
        rest = piece.removeprefix(b" ")  # a space only ever starts a word
        return piece == piece.lower() and (piece == b" " or rest.split() == [rest])

    ranks = read_ranks(os.path.join(tokenizer_dir, RANKS))
    weights = {piece: 1 / (rank + 50) for piece, rank in ranks.items() if usable(piece)}
    total = math.log(sum(weights.values()))
    return {piece: math.log(w) - total for piece, w in weights.items()}


def index_words(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of two kinds for every block: documents as word numbers, and the block's distinct words.

    Document rows have ``doc_id, held_out, ids``; word rows have ``nth, word, n``, where ``n`` counts
    the word in training documents. Words are split at ASCII blanks, with A-Z in lower case.
    """
    names = ["block", "doc_id", "held_out", "ids", "nth", "word", "n"]
    types = [pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.int32(), pa.binary(), pa.int64()]

    def rows(**columns) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[c], t) if c in columns else pa.nulls(size, t) for c, t in zip(names, types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block, size = TaskContext.get().partitionId() << 32, 0
        number: dict[bytes, int] = defaultdict()
        number.default_factory = number.__len__
        trained = [np.zeros(0, np.int32)]

        def words() -> pa.RecordBatch:
            counts = np.bincount(np.concatenate(trained), minlength=len(number)) if number else []
            return rows(block=np.full(len(number), block), nth=np.arange(len(number), dtype=np.int32),
                        word=list(number), n=counts)

        for batch in batches:
            ids = []
            for out, body in zip(each(batch.column(1)), each(batch.column(2))):
                tokens = (body or b"").lower().split()
                found = np.fromiter(map(number.__getitem__, tokens), np.int32, len(tokens))
                if not out:
                    trained.append(found)
                # Bytes of equal weight side by side compress well.
                ids.append(found.view(np.uint8).reshape(-1, 4).T.tobytes())
                size += len(body or b"")
            yield rows(block=np.full(len(ids), block), doc_id=batch.column(0), held_out=batch.column(1), ids=ids)
            if size >= BLOCK_BYTES:
                yield words()
                number.clear()
                trained, block, size = [np.zeros(0, np.int32)], block + 1, 0
        yield words()

    source = docs.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                         F.col(text).cast("binary").alias("text"))
    return source.mapInArrow(run, "block long, doc_id long, held_out boolean, ids binary, nth int, word binary, n long")


def fit_pieces(words: DataFrame, tokenizer_dir: str, rounds: int = FITS) -> dict[bytes, float]:
    """Piece log probabilities that make the training words likely, given as ``word, n``.

    Every round reads all words, each counting as often as it occurs.
    Only expected counts by piece, at most the vocabulary, reach the driver.
    """
    pieces = starting_pieces(tokenizer_dir)
    for _ in range(rounds):
        def expect(batches: Iterator[pa.RecordBatch], pieces=pieces) -> Iterator[pa.RecordBatch]:
            lattice, counts = Lattice(pieces), defaultdict(float)
            for batch in batches:
                for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    lattice.add_expected(word, counts, n)
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()),
                                              pa.array(list(counts.values()), pa.float64())], ["piece", "n"])

        counted = words.select("word", "n").mapInArrow(expect, "piece binary, n double").groupBy("piece").agg(F.sum("n").alias("n"))
        counts = {bytes(r["piece"]): r["n"] for r in counted.collect()}
        weights = {piece: max(counts.get(piece, 0.0), SMALLEST) for piece in pieces}
        total = math.log(sum(weights.values()))
        pieces = {piece: math.log(w) - total for piece, w in weights.items()}
    return pieces


def score_texts(docs: DataFrame, held_out: Column, tokenizer_dir: str, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Scores every text after learning from the rows where ``held_out`` is not true.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. The tokens of a
    text are its words and one end; ``n_known`` of them occur in the training texts, which hold
    ``train_tokens``. ``score`` is the log10 probability of the text: of each word, summed over all its
    cuts, and of where the text ends. ``base_score`` is that of single words with one added to every
    count. Null texts count as empty.
    """
    indexed = write_table(index_words(docs, held_out, key, text), "indexed-texts")
    entries = indexed.filter("word is not null").select("block", "nth", "word", "n")
    texts = indexed.filter("ids is not null").select("block", "doc_id", "held_out", "ids")
    words = write_table(entries.groupBy("word").agg(F.sum("n").alias("n")).sortWithinPartitions("word"), "word-counts")
    ends = texts.filter("not held_out").count()
    seen = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1))).first()
    total, types = seen[0] + ends, seen[1] + (ends > 0)
    stops = (ends + 1) / (total + 2)  # probability that a text ends after any word; never 0 or 1
    pieces = fit_pieces(words.filter("n > 0"), tokenizer_dir)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, goes_on = Lattice(pieces), math.log10(1 - stops)
        for batch in batches:
            marginal = np.array([lattice.log_probability(w) for w in batch.column(0).to_pylist()], np.float64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(marginal / math.log(10) + goes_on)],
                                             ["word", "n", "score"])

    # Written, so that the join below sees two plain tables and can split a word found in every block.
    scored = write_table(words.mapInArrow(score, "word binary, n long, score double"), "word-scores")
    answers = entries.select("block", "nth", "word").join(scored, "word").select(
        F.col("block").alias("answer_block"), F.col("nth").alias("at"), "n", "score")
    low = math.log10(total + types + 1)
    end_base = math.log10(ends + 1) - low
    end_score = math.log10(stops)

    def add_up(texts: pa.Table, answers: pa.Table) -> pa.Table:
        nth = answers.column("at").to_numpy()
        n, word_score = np.zeros(len(nth), np.int64), np.zeros(len(nth))
        n[nth], word_score[nth] = answers.column("n").to_numpy(), answers.column("score").to_numpy()
        base, known = np.log10(n + 1) - low, n > 0
        out = []
        for packed in texts.column("ids").to_pylist():
            ids = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view(np.int32).ravel()
            out.append((len(ids) + 1, int(known[ids].sum()) + (ends > 0), total,
                        float(base[ids].sum()) + end_base, float(word_score[ids].sum()) + end_score))
        columns = [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 3 + [pa.float64()] * 2)]
        return pa.Table.from_arrays(
            [texts.column("doc_id"), texts.column("held_out"), *columns],
            ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return (texts.groupBy("block").cogroup(answers.groupBy("answer_block"))
                 .applyInArrow(add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, "
                                       "train_tokens long, base_score double, score double"))
