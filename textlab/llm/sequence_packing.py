"""Packing tokenised documents into as few fixed-length training sequences as possible.

Documents become pieces of at most one sequence's length. Only the histogram of piece lengths
reaches the driver, where :mod:`textlab.llm.packing_plan` decides which lengths share a sequence.
Pieces of one length are interchangeable, so each is numbered within its length, by slices that
spread a very common length over many tasks, and its number says which sequence and place it gets.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlab.llm.packing_plan import packing_plan
from textlab.llm.token_ids import token_ids
from textlab.llm.words import each
from textlab.session import write_table

END = b"\0\0\0\0"  # id 0 closes every document


def document_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int = 2048, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` for every document; a null text counts as empty.

    A document longer than ``capacity`` is cut into pieces of that length, of which the first may
    be shorter.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids(tokenizer_dir)
        for batch in batches:
            rows = []
            for doc, body in zip(each(batch.column(0)), each(batch.column(1))):
                ids = encoder.encode(body or "") + END
                total = len(ids) // 4
                ends = range(total % capacity or capacity, total + 1, capacity) if total > capacity else [total]
                start = 0
                for piece, end in enumerate(ends):
                    rows.append((doc, piece, start, end - start, zlib.crc32(ids[4 * start:4 * end])))
                    start = end
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])
        encoder.clear()  # the process goes on to other tasks

    source = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return source.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _places(plan: list[tuple[dict[int, int], int]]) -> tuple[np.ndarray, ...]:
    """Where the pieces of each length go: arrays ``length, first number, sequence, offset``, sorted.

    The piece numbered ``first number + i`` of a length goes to ``sequence + i`` at ``offset``.
    """
    rows, placed, sequence = [], {}, 0
    for mix, many in plan:
        offset = 0
        for length, pieces in sorted(mix.items(), reverse=True):
            for _ in range(pieces):
                rows.append((length, placed.get(length, 0), sequence, offset))
                placed[length] = placed.get(length, 0) + many
                offset += length
        sequence += many
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 4).T)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """All rows of ``pieces`` with their ``sequence_id`` and gapless ``offset`` in that sequence.

    ``pieces`` needs ``doc_id, piece, length`` and is read twice, so pass a written table.
    """
    spark = pieces.sparkSession
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    length, first, sequence, offset = _places(packing_plan(histogram, capacity))
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slices)))
    counts = sliced.groupBy("length", "slice").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "slice").orderBy("doc_id", "piece", "ids_crc32")
    numbered = (sliced.withColumn("nth", F.row_number().over(within) - 1)
                      .join(starts, ["length", "slice"])
                      .withColumn("nth", F.col("nth") + F.col("before"))
                      .select(*pieces.columns, "nth"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One ascending key for (length, number): each length starts after all numbers of the last.
        values = np.unique(length)
        top = np.int64(1) << 50
        place_key = np.searchsorted(values, length) * top + first
        for batch in batches:
            nth = batch.column("nth").to_numpy()
            own = np.searchsorted(values, batch.column("length").to_numpy()) * top + nth
            place = np.searchsorted(place_key, own, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence[place] + nth - first[place]), pa.array(offset[place])],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(run, f"{fields}, sequence_id long, offset long")


def packed_sequences(docs: DataFrame, tokenizer_dir: str, capacity: int = 2048, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Every document appears, empty and null ones as their end token alone.
    """
    pieces = write_table(document_pieces(docs, tokenizer_dir, capacity, key, text), "document-pieces")
    return pack(pieces, capacity)
