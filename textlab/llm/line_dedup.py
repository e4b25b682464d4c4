"""Removing lines that many documents repeat.

Every long enough line is reduced to a 128-bit hash of its key. The hashes are range-partitioned
and sorted by hash, then document (largest first), then position, so one streaming pass meets the
document that keeps a line first and all others after it. Ranges are cut by document too, so a line
found in a large share of all documents spreads over many tasks. What comes out is a compressed
keep bitmap per document, never text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlab.llm.words import each
from textlab.session import write_table

DROP, OPEN, WITNESS = 0, 1, 2


def line_keys(text: bytes, min_chars: int) -> Iterator[tuple[int, bytes]]:
    """``position, key`` of every line whose key has ``min_chars`` code points or more.

    The key is the line without ASCII blanks at its ends and with A-Z in lower case.
    """
    for at, line in enumerate(text.lower().split(b"\n")):
        key = line.strip()
        if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars):
            yield at, key


def line_hashes(docs: DataFrame, min_chars: int, key: str, text: str) -> DataFrame:
    """``h1, h2, doc_id, pos`` of every line that may be dropped."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at, digests = [], [], []
            for doc, body in zip(each(batch.column(0)), each(batch.column(1))):
                for pos, line in line_keys(body, min_chars):
                    ids.append(doc)
                    at.append(pos)
                    digests.append(xxhash.xxh3_128_digest(line))
            h = np.frombuffer(b"".join(digests), ">i8").astype(np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(h[:, 0]), pa.array(h[:, 1]), pa.array(ids, pa.int64()), pa.array(at, pa.int32())],
                ["h1", "h2", "doc_id", "pos"])

    source = (docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
                  .filter("doc_id is not null and text is not null"))
    return source.mapInArrow(run, "h1 long, h2 long, doc_id long, pos int")


def _stream_repeats(min_docs: int):
    """Streams one sorted range and yields the rows of lines that ``min_docs`` documents share.

    ``state`` is DROP for a line to remove. The range's first and last line may go on in the
    neighbouring ranges: their undecided rows come out as OPEN, and a few rows of the last line
    that are already decided come out as WITNESS of the documents that hold it.
    """
    columns = ["h1", "h2", "doc_id", "pos"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, held = None, None  # the range's first line; rows of the line that may go on
        for rows in frames:
            rows["done"] = False
            rows = rows if held is None else pd.concat([held, rows], ignore_index=True)
            if not len(rows):
                continue
            h1, h2, doc = (rows[c].to_numpy() for c in columns[:3])
            first = (h1[0], h2[0]) if first is None else first
            new_line = np.r_[True, (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])]
            new_doc = new_line | np.r_[True, doc[1:] != doc[:-1]]
            line = np.cumsum(new_line) - 1
            n_docs = np.bincount(line, new_doc)[line]
            nth = np.cumsum(new_doc)
            nth = nth - nth[new_line][line]  # 0 in the largest document with this line
            opening = (h1 == first[0]) & (h2 == first[1])
            fresh = ~rows["done"].to_numpy()
            drop = fresh & ~opening & (n_docs >= min_docs) & (nth > 0)
            yield rows.loc[drop, columns].assign(state=DROP)
            yield rows.loc[fresh & opening, columns].assign(state=OPEN)
            last = line == line[-1]
            if opening[-1]:
                held = rows.iloc[:0]
            elif n_docs[-1] >= min_docs:  # decided: enough to remember one row of some documents
                held = rows[last & new_doc & (nth < min_docs)].assign(done=True)
            else:
                held = rows[last]
        if held is not None and len(held):
            yield held[columns].assign(state=np.where(held["done"], WITNESS, OPEN))

    return run


def repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``doc_id, pos`` of every line to drop.

    A line is dropped when ``min_docs`` documents or more hold its key, except in the one with the
    largest id.
    """
    hashes = write_table(line_hashes(docs, min_chars, key, text), "line-hashes")
    order = [F.col("h1"), F.col("h2"), F.col("doc_id").desc(), F.col("pos")]
    found = write_table(
        hashes.repartitionByRange(*order).sortWithinPartitions(*order)
              .mapInPandas(_stream_repeats(min_docs), "h1 long, h2 long, doc_id long, pos int, state int"),
        "repeated-lines")
    unsure = found.filter(F.col("state") != DROP)
    # Lines at the ends of ranges: two per range at most, so this table is small enough to send to all.
    holders = (unsure.groupBy("h1", "h2", "doc_id").agg(F.lit(1).alias("one"))
                     .groupBy("h1", "h2").agg(F.count("one").alias("docs"), F.max("doc_id").alias("keeper"))
                     .filter(F.col("docs") >= min_docs))
    settled = (unsure.filter(F.col("state") == OPEN).join(F.broadcast(holders), ["h1", "h2"])
                     .filter(F.col("doc_id") != F.col("keeper")))
    return found.filter(F.col("state") == DROP).select("doc_id", "pos").unionByName(settled.select("doc_id", "pos"))


def encode_bitmap(dropped: list[int]) -> bytes:
    """Compressed bitmap with a 1 for each line to keep, up to the last dropped one and its byte."""
    keep = np.ones(max(dropped) // 8 * 8 + 8, np.uint8)
    keep[dropped] = 0
    return zlib.compress(np.packbits(keep).tobytes())


def decode_bitmap(bitmap: bytes | None, n_lines: int) -> np.ndarray:
    """Which of ``n_lines`` lines stay; lines past the bitmap's end stay, and so does all without one."""
    keep = np.ones(n_lines, bool)
    if bitmap is not None:
        bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[:n_lines]
        keep[:len(bits)] = bits.astype(bool)
    return keep


def line_keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """``doc_id, keep_bitmap`` of every document that loses a line; see :func:`apply_keep_bitmaps`.

    Rows with a null id or text lose nothing. Repeated rows with one id count as one document.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = [encode_bitmap(x) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(maps, pa.binary())],
                                             ["doc_id", "keep_bitmap"])

    return (repeated_lines(docs, min_chars, min_docs, key, text)
            .groupBy("doc_id").agg(F.collect_set("pos").alias("dropped"))
            .mapInArrow(run, "doc_id long, keep_bitmap binary"))


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All rows of ``docs`` with the kept lines in ``text`` and the counts ``n_lines, n_dropped``.

    A null text is one empty line and stays null.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, gone = [], [], []
            for body, bitmap in zip(each(batch.column("_line_text")), each(batch.column("_line_bitmap"))):
                lines = (body or b"").split(b"\n")
                if bitmap is not None:
                    stay = [line for line, keep in zip(lines, decode_bitmap(bitmap, len(lines))) if keep]
                    body = b"\n".join(stay)
                    gone.append(len(lines) - len(stay))
                else:
                    gone.append(0)
                kept.append(body)
                total.append(len(lines))
            rest = [batch.column(c) for c in batch.schema.names if c not in ("_line_text", "_line_bitmap")]
            yield pa.RecordBatch.from_arrays(
                [*rest, pa.array(kept, pa.binary()), pa.array(total, pa.int64()), pa.array(gone, pa.int64())],
                [*(c for c in batch.schema.names if c not in ("_line_text", "_line_bitmap")), "_line_kept", "_line_total", "_line_gone"])

    others = [c for c in docs.columns if c not in (text, "n_lines", "n_dropped")]
    maps = bitmaps.select(F.col("doc_id").alias("_line_doc"), F.col("keep_bitmap").alias("_line_bitmap"))
    joined = docs.join(maps, F.col(key) == F.col("_line_doc"), "left")
    source = joined.select(*others, F.col(text).cast("binary").alias("_line_text"), "_line_bitmap")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*others).schema)
    out = source.mapInArrow(run, f"{fields}, _line_kept binary, _line_total long, _line_gone long")
    columns = [F.col("_line_kept").cast("string").alias(text) if c == text else F.col(c)
               for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return out.select(*columns, F.col("_line_total").alias("n_lines"), F.col("_line_gone").alias("n_dropped"))
