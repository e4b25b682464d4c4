"""Grouping spelling variants: words that differ by one letter, and the common form of each.

Words are found with a bit-sliced index. For every position and letter it holds a set of the words
that have this letter there, as the bits of one number. Reading a word letter by letter keeps the set
of words without an error so far and those with one error, for each kind of error: a replaced letter
meets the same position, a missing one the next and an extra one the previous. Every step is a few
bit operations for all words at once.

Words that differ by one letter share their first half or the rest of it. So the index is cut into
parts by these halves, and only words in the same part are compared.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlab.session import write_table

LETTERS = r"[A-Za-zÀ-ÿ]++"
SLICE = 4096  # words of one side of a task
FOUND = "word string, n_near long, near_n long, near_word string"


class PositionIndex:
    """The words of one part, as a set per position and letter. Earlier words win where one is to be chosen.

    ``shorter`` is the length of the shorter words; the others have one letter more.
    """

    def __init__(self, words: list[str], shorter: int):
        self.shorter, self.half = shorter, shorter // 2
        self.at: dict[tuple[int, str], int] = defaultdict(int)
        self.short = self.long = 0
        for i, word in enumerate(words):
            bit = 1 << i
            for place in enumerate(word):
                self.at[place] |= bit
            if len(word) == shorter:
                self.short |= bit
            else:
                self.long |= bit

    def near(self, word: str, among: int, same_start: bool) -> int:
        """Which of the words ``among`` differ from ``word`` by one letter, as bits.

        Two longer words belong to another part. ``same_start`` tells whether to return those that share
        the first half or those that don't, so a pair in two parts counts once.
        """
        at, exact, start = self.at.get, among, 0
        replaced = missing = extra = 0
        if len(word) == self.shorter:
            for i, letter in enumerate(word):
                here, later = at((i, letter), 0), at((i + 1, letter), 0)
                replaced = replaced & here | exact
                missing = (missing | exact) & later
                exact &= here
                if i + 1 == self.half:
                    start = exact
                if not (replaced or missing):
                    return 0
            found = replaced & self.short & ~exact | (missing | exact) & self.long
        else:
            for i, letter in enumerate(word):
                extra = extra & at((i - 1, letter), 0) | exact
                exact &= at((i, letter), 0)
                if i + 1 == self.half:
                    start = exact
                if not extra:
                    return 0
            found = extra & self.short
        return found & start if same_start else found & ~start


def document_words(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, word`` for every run of letters in the texts, with A to Z in lower case. Null texts have none."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    runs = F.regexp_extract_all(F.translate(F.col(text).cast("string"), upper, lower), F.lit(LETTERS), F.lit(0))
    return docs.select(F.col(key).alias("key"), F.explode(runs).alias("word"))


def word_counts(words: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """``word, n`` for the distinct words of at least ``shortest`` letters that occur ``least`` times or more."""
    return (words.filter(F.char_length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                 .filter(F.col("n") >= least))


def _parts(counts: DataFrame) -> DataFrame:
    """Every word once for each part it belongs to, and for each pair of slices of a large part."""
    length = F.char_length("word")
    sides = []
    for shorter in (length, length - 1):
        half = F.floor(shorter / 2).cast("int")
        sides += [F.struct(shorter.alias("shorter"), F.lit(True).alias("same_start"),
                           F.xxhash64(F.substring("word", F.lit(1), half)).alias("part")),
                  F.struct(shorter.alias("shorter"), F.lit(False).alias("same_start"),
                           F.xxhash64(F.substring(F.col("word"), length - (shorter - half) + 1, shorter - half)).alias("part"))]
    part = ["shorter", "same_start", "part"]
    rows = counts.select("word", "n", F.explode(F.array(*sides)).alias("at")).select("word", "n", "at.*")
    sizes = rows.groupBy(*part).agg(F.ceil(F.count(F.lit(1)) / SLICE).cast("int").alias("slices")).filter("slices > 1")
    own = F.pmod(F.xxhash64("word"), F.coalesce("slices", F.lit(1))).cast("int")
    meets = F.explode(F.sequence(F.lit(0), F.coalesce("slices", F.lit(1)) - 1))
    return (rows.join(sizes, part, "left").withColumn("own", own).withColumn("other", meets)
                .select(*part, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own",
                        "word", "n"))


def _near_in_part(shorter: int, same_start: bool, rows: list[tuple[int, str, int]]) -> Iterator[tuple]:
    """``word, number of near words, n and word of the commonest`` for the words of one pair of slices."""
    words = [word for _, word, _ in rows]
    index = PositionIndex(words, shorter)
    slices = {own: sum(1 << i for i, row in enumerate(rows) if row[0] == own) for own in {own for own, _, _ in rows}}
    everything = (1 << len(rows)) - 1
    for own, word, _ in rows:
        found = index.near(word, everything ^ slices[own] if len(slices) > 1 else everything, same_start)
        if found:
            _, best, n = rows[(found & -found).bit_length() - 1]
            yield word, found.bit_count(), n, best


def near_words(counts: DataFrame) -> DataFrame:
    """``word, n_near, near_n, near_word`` for the words of ``counts`` that differ from others by one letter.

    ``near_word`` is the commonest of them, the smallest in code-point order on ties, and ``near_n`` how
    often it occurs. ``counts`` holds ``word, n`` with distinct words of two letters or more.
    """
    group = ["shorter", "same_start", "part", "low", "high"]

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found: list[tuple] = []
        for (shorter, same_start, _, low, high), members in groupby(rows, lambda row: row[:5]):
            members = [row[5:] for row in members]
            # Of two slices, one may have come out empty: its words meet in tasks of their own.
            if len(members) > 1 and (low == high or len({own for own, _, _ in members}) > 1):
                found += _near_in_part(shorter, same_start, members)
            if len(found) >= 10_000:
                yield _batch(found)
                found = []
        yield _batch(found)

    parts = _parts(counts).repartition(*group).sortWithinPartitions(*group, F.desc("n"), "word")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near_word"))
    return (parts.mapInArrow(search, FOUND).groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
                 .select("word", "n_near", (-F.col("best.rank")).alias("near_n"), "best.near_word"))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 4
    types = [pa.string(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                      ["word", "n_near", "near_n", "near_word"])


def spelling_variants(counts: DataFrame, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``counts`` (``word, n``).

    A word's ``form`` is the commonest word that differs from it by one letter, if that one occurs at
    least ``ratio`` times as often, else null. ``root`` is the end of the chain of forms. A form has at
    most a few thousand variants, so no word gathers a large share of the rows.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, so that chains of forms end")
    counts = write_table(counts.select("word", F.col("n").cast("long").alias("n")), "word-counts")
    accepted = F.col("near_n") >= F.col("n") * ratio
    words = write_table(
        counts.join(near_words(counts), "word", "left")
              .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                      F.when(accepted, F.col("near_word")).alias("form"), F.when(accepted, F.col("near_n")).alias("form_n")),
        "near-words")
    forms = words.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:  # every step doubles how far a root is followed
        forms = write_table(forms, "word-roots")
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = forms.join(further, "root", "left")
        if joined.filter("next is not null").isEmpty():
            break
        forms = joined.select("word", F.coalesce("next", "root").alias("root"))
    return words.join(forms, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def without_letter(word: Column, place: Column) -> Column:
    """``word`` without the letter at ``place``, counted from 0."""
    return F.concat(F.substring(word, F.lit(1), place), F.substring(word, place + 2, F.char_length(word)))
