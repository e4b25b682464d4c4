"""Small document tables with odd rows, made up for these tests."""

from __future__ import annotations

import pytest

# Columns besides the usual ones carry names that the operators use themselves.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, fp long, component_id long, pos int, "
          "n long, word string, n_lines long, length long, piece int, score double, secrets string, priority double")


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from ``(doc_id, text)`` or ``(doc_id, text, lang)`` rows."""
    def make(rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else None, "s", None if r[1] is None else len(r[1]),
                 *[None] * 11) for r in rows]
        return spark.createDataFrame(full, SCHEMA).repartition(4)
    return make


ODD_TEXTS = [None, "", " ", "\n", "\n\n \t\n", "x", "a  b   c　d e", "ÉTÉ İstanbul \U0001F600 naïve",
             "word " * 30_000, "z" * 50_000, "one two three", "one two three", "ONE two\tthree", "\x1c\x85 mixed\x0bblanks\x0c"]


@pytest.fixture(scope="session")
def odd_documents(documents):
    """Null, blank, very long and repeated texts; a repeated row and rows without an id."""
    rows = list(enumerate(ODD_TEXTS))
    return documents([*rows, rows[-1], (None, "no id"), (None, None)])
