"""Text column expressions, all JVM-side (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters the title tokenizer splits on:
# space, tab, LF, VT, FF, CR (Java regex syntax).
ASCII_WS = "[ \\t\\n\\x0B\\f\\r]"

# Whitespace runs collapsed when comparing titles and bodies for duplicates:
# the six ASCII characters above plus U+3000 (ideographic space) and U+00A0 (no-break space).
DUP_WS = "[ \\t\\n\\x0B\\f\\r\\u3000\\u00A0]+"

# A feature-extractor word: a run of two or more Unicode letters, digits of any
# number category, or underscores.
ANALYZER_WORD = "[\\p{L}\\p{N}_]{2,}"

# A word-cloud word: a letter, digit or underscore followed by letters, digits,
# underscores or apostrophes.
CLOUD_WORD = "[\\p{L}\\p{N}_][\\p{L}\\p{N}_']*"


def whitespace_tokens(title: Column) -> Column:
    """Lower-case ``title`` and split it at every single ASCII whitespace character.

    Trailing empty tokens are dropped, leading and interior ones kept: ``'A  b\\tC '``
    gives ``a, '', b, c``. An empty title gives one empty token; a null or all-whitespace
    title gives no tokens. U+3000, no-break space and punctuation do not split.
    """
    lowered = F.lower(title)
    stripped = F.regexp_replace(lowered, ASCII_WS + "+\\z", "")
    empty = F.array().cast("array<string>")
    return (F.when(title.isNull(), empty)
            .when((F.length(title) > 0) & (F.length(stripped) == 0), empty)
            .otherwise(F.split(stripped, ASCII_WS, -1)))


def analyzer_words(text: Column) -> Column:
    """Lower-cased runs of two or more word characters, in order."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(ANALYZER_WORD), 0)


def normalise_whitespace(text: Column) -> Column:
    """Collapse each whitespace run (ASCII, U+3000, U+00A0) to one space and trim the ends."""
    collapsed = F.regexp_replace(text, DUP_WS, " ")
    return F.regexp_replace(collapsed, "\\A \\z|\\A | \\z", "")


def trim_blanks(text: Column) -> Column:
    """Strip leading and trailing Unicode/ASCII whitespace (used for category labels)."""
    return F.regexp_replace(text, "\\A[\\s\\u3000\\u00A0]+|[\\s\\u3000\\u00A0]+\\z", "")


def cloud_words(token: Column) -> Column:
    """Word-cloud words inside one token, with a final ``'s`` removed from each."""
    runs = F.regexp_extract_all(token, F.lit(CLOUD_WORD), 0)
    return F.transform(runs, lambda w: F.regexp_replace(w, "'s\\z", ""))


def ngram_structs(tokens: Column, n_min: int = 1, n_max: int = 3) -> Column:
    """Array of ``struct(n, pos, term)`` for every n-gram of ``tokens``, ``n_min <= n <= n_max``.

    A gram of size n starts at every ``i`` with ``i + n <= size(tokens)``; its term is the
    tokens joined by single spaces.
    """
    def gram_at(n: int):
        return lambda i: F.struct(F.lit(n).alias("n"), i.cast("int").alias("pos"),
                                  F.array_join(F.slice(tokens, i + 1, n), " ").alias("term"))

    parts = []
    for n in range(n_min, n_max + 1):
        grams = F.transform(F.sequence(F.lit(0), F.size(tokens) - n), gram_at(n))
        parts.append(F.when(F.size(tokens) >= n, grams)
                     .otherwise(F.array().cast("array<struct<n:int,pos:int,term:string>>")))
    return F.concat(*parts) if len(parts) > 1 else parts[0]
