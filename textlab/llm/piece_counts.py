"""Counting word pieces without building them.

Greedy longest-match splitting of words runs on an automaton: a trie of the vocabulary whose nodes
know where to go on when the next character doesn't fit, and how many pieces are complete by then.
Every character is read once, whatever the length of the pieces.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlab.llm.words import each

VOCABULARY = "piece_bpe_32k.model"
START = "▁"  # marks pieces that start a word
FIRST, LATER = 0, 1  # roots of the pieces that start a word and of those that go on


class PieceCounter(dict):
    """Numbers of greedy longest-match pieces by word; common words are remembered."""

    def __init__(self, pieces: Iterable[str], remembered: int = 150_000, longest: int = 48):
        super().__init__()
        self.remembered, self.longest = remembered, longest
        self._next: list[dict[str, int]] = [{}, {}]
        whole = [False, False]
        for piece in pieces:
            node = FIRST if piece.startswith(START) else LATER
            for char in piece:
                node = self._next[node].setdefault(char, len(self._next))
                if node == len(self._next):
                    self._next.append({})
                    whole.append(False)
            whole[node] = True
        # Where to go on from each node when the next character fails, and the pieces done by then.
        self._fail: list[int | None] = [None] * len(whole)
        self._done = [0] * len(whole)
        waiting = deque([FIRST, LATER])
        while waiting:
            parent = waiting.popleft()
            for char, node in self._next[parent].items():
                waiting.append(node)
                if whole[node]:
                    self._fail[node], self._done[node] = LATER, 1
                    continue
                back, done = self._fail[parent], self._done[parent]
                while back is not None and char not in self._next[back]:
                    done += self._done[back]
                    back = self._fail[back]
                if back is not None:
                    self._fail[node], self._done[node] = self._next[back][char], done

    def count(self, word: str) -> int:
        """Pieces of ``word``, or 0 if the vocabulary can't spell it."""
        step, fail, done = self._next, self._fail, self._done
        node, pieces = FIRST, 0
        for char in START + word:
            while char not in step[node]:
                pieces += done[node]
                node = fail[node]
                if node is None:
                    return 0
            node = step[node][char]
        while node != LATER:
            pieces += done[node]
            node = fail[node]
            if node is None:
                return 0
        return pieces

    def __missing__(self, word: str) -> int:
        pieces = self.count(word)
        if len(word) <= self.longest:
            if len(self) >= self.remembered:
                self.clear()
            self[word] = pieces
        return pieces


def vocabulary(folder: str) -> list[str]:
    """The ordinary pieces of the public vocabulary in ``folder``."""
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, VOCABULARY))
    return [model.id_to_piece(i) for i in range(model.vocab_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


@lru_cache(maxsize=1)
def _counter(folder: str) -> PieceCounter:
    return PieceCounter(vocabulary(folder))


def count_pieces(docs: DataFrame, tokenizer_dir: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_tokens, n_words, n_unknown`` for every row.

    Words are split at white space. A word that the vocabulary can't spell is one unknown token. Null
    and empty texts have no tokens.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_dir)
        for batch in batches:
            tokens, total, unknown = [], [], []
            for body in each(batch.column(1)):
                counts = list(map(counter.__getitem__, (body or "").split()))
                unknown.append(counts.count(0))
                total.append(len(counts))
                tokens.append(sum(counts) + unknown[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in (tokens, total, unknown))],
                ["doc_id", "n_tokens", "n_words", "n_unknown"])

    source = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return source.mapInArrow(run, "doc_id long, n_tokens long, n_words long, n_unknown long")
