"""Reading texts from batches and splitting them into plain words, fast."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa

MARKS = re.compile(rb"[!-/:-@[-`{-~]+")  # runs of ASCII punctuation
NO_MARKS = bytes(32 if MARKS.match(bytes([b])) else b for b in range(256))


def plain_words(lowered: bytes) -> list[bytes]:
    """The words of a UTF-8 text, split at ASCII blanks and punctuation."""
    return lowered.translate(NO_MARKS).split()


def each(column: pa.Array) -> Iterator:
    """The values of an Arrow column one by one, so a batch of long texts isn't held twice."""
    return (value.as_py() for value in column)
