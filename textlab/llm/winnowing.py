"""Fingerprints of texts by winnowing, with column expressions only.

Every run of ``gram`` characters has a polynomial rolling hash. A window slides over these hashes and
chooses the smallest, the rightmost one on ties; the chosen hashes and their positions are the
fingerprint. Two texts that share a passage of :func:`guarantee` characters share a hash, whatever
stands around it, and the positions tell where.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM, WINDOW = 16, 32
PRIME = 1_073_741_789  # below 2**30, so that a sum of four products fits into a long
BASE = 8191
BITS = 32  # of a packed position and hash that belong to the hash: the last eight hexadecimal digits
PLACE_BITS = 20  # for the position within a piece of a text
PLACES = 1 << PLACE_BITS
PIECE = 1 << 16  # windows of a text hashed at once; bounds the memory for very long texts
ENTRIES = "array<struct<gram:bigint,end:int>>"


def guarantee(gram: int = GRAM, window: int = WINDOW) -> int:
    """Length of the shortest passages that always leave a common hash in two texts."""
    return gram + window - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _gram_hashes(text: Column, gram: int) -> Column:
    """``hash * PLACES - position`` for the rolling hash of every ``gram`` characters in a row.

    The smallest of these numbers has the smallest hash, and the last position on ties. Hashes of longer
    runs are put together from those of their halves. Nulls stand for runs that would pass the end.
    """
    def doubled(size: int) -> Callable[[Column], Column]:
        factor = pow(BASE, size, PRIME)
        return lambda known: F.zip_with(known, F.slice(known, F.lit(size + 1), F.size(known)),
                                        lambda a, b: (a * factor + b) % PRIME)

    known, size = F.transform(F.split(text, ""), lambda c: F.ascii(c).cast("long")), 1
    while size < gram:
        known, size = _let(known, doubled(size)), size * 2
    return F.transform(known, lambda h, at: h * PLACES - at)


def _place(packed: Column) -> Column:
    return (-packed).bitwiseAND(F.lit(PLACES - 1))


def _candidates(values: Column, count: Column, window: int) -> Column:
    """The few of ``count`` values that may be the smallest of a window.

    A window holds a whole block of half its length, which is the value's own or next to it, so a value
    above the smallest ones of all three blocks is never chosen.
    """
    half = window // 2
    bits = half.bit_length() - 1
    lows = F.transform(F.sequence(F.lit(0), F.shiftright(count - 1, bits)), lambda b: _let(
        b * half, lambda start: F.array_min(F.array(*(F.get(values, start + i) for i in range(half))))))
    limits = _let(lows, lambda low: F.transform(low, lambda x, b: F.greatest(x, F.get(low, b - 1), F.get(low, b + 1))))
    return _let(limits, lambda limit: F.filter(values, lambda x, at: x <= F.get(limit, F.shiftright(at, bits))))


def _window_minima(values: Column, count: Column, window: int) -> Column:
    """The distinct smallest values of every ``window`` of ``count`` values in a row, or of all if they are fewer."""
    def chosen(few: Column) -> Column:
        def room(x: Column, i: Column) -> Column:
            # A smaller value within reach is among the next candidates, as each has a place of its own.
            after, before = ([F.when(F.get(few, i + step) < x, _place(F.get(few, i + step))) for step in steps]
                             for steps in (range(1, window), range(-1, -window, -1)))
            return F.coalesce(*after, count) - F.coalesce(*before, F.lit(-1)) > F.least(count, F.lit(window))
        return F.filter(few, room)

    return _let(_candidates(values, count, window), chosen)


def _winnow_piece(text: Column, offset: Column, gram: int, window: int) -> Column:
    """``gram, end`` of the chosen hashes of a non-empty piece that starts at ``offset``."""
    size = F.greatest(F.char_length(text), F.lit(gram))
    chosen = _let(size - gram + 1, lambda count: _let(
        _gram_hashes(F.rpad(text, size, "\0"), gram), lambda values: _window_minima(values, count, window)))

    def entry(known: Column) -> Column:
        def build(packed: Column, i: Column) -> Column:
            before = F.get(known, i - 1)
            # A smaller hash is chosen as it enters, a larger one when the one before has left.
            first = F.when(i == 0, 0).when(packed < before, F.greatest(_place(packed) - window + 1, F.lit(0))) \
                     .otherwise(_place(before) + 1)
            where = (offset + _place(packed)).cast("long")
            return F.struct((where * (1 << BITS) + F.shiftright(packed + PLACES - 1, PLACE_BITS)).alias("gram"),
                            (offset + first + guarantee(gram, window)).cast("int").alias("end"))
        return F.transform(known, build)

    return _let(chosen, entry)


def winnow(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The fingerprint of a text: an array of ``gram, end`` in order of position.

    ``gram`` packs a position (in code points, from 0) and the hash found there; :func:`positions` and
    :func:`hashes` take it apart. ``end`` is the length of the shortest beginning of the text whose
    fingerprint holds the entry too. A text with fewer grams than a window has one entry, one shorter
    than a gram counts as filled up to it, and null and empty texts have none. ``gram`` and ``window``
    are powers of two.
    """
    for size in (gram, window):
        if size < 2 or size & size - 1:
            raise ValueError("gram and window must be powers of two, two at least")
    body = F.coalesce(text, F.lit(""))
    reach = guarantee(gram, window) - 1
    pieces = F.sequence(F.lit(0), F.floor(F.greatest(F.char_length(body) - reach - 1, F.lit(0)) / PIECE).cast("int"))
    found = F.flatten(F.transform(pieces, lambda i: _winnow_piece(
        F.substring(body, i * PIECE + 1, F.lit(PIECE + reach)), i * PIECE, gram, window)))
    # The first window of a piece may choose what the last one of the piece before has chosen.
    joined = _let(found, lambda known: F.filter(
        known, lambda e, i: (i == 0) | (e["gram"] != F.get(known, i - 1)["gram"])))
    return F.when(F.char_length(body) > 0, joined.cast(ENTRIES)).otherwise(F.array().cast(ENTRIES))


def compact(marks: Column) -> Column:
    """A fingerprint as a struct of two arrays, which takes less than half the space of an array of structs."""
    return _let(marks, lambda m: F.struct(m["gram"].alias("gram"), m["end"].alias("end")))


def entries(marks: Column) -> Column:
    """The array of ``gram, end`` that :func:`compact` was given."""
    return F.arrays_zip(marks["gram"], marks["end"]).cast(ENTRIES)


def positions(grams: Column) -> Column:
    """Where the hashes of a fingerprint were found, in code points from 0."""
    return F.transform(grams, lambda g: F.shiftright(g, BITS))


def hashes(grams: Column) -> Column:
    """The distinct hashes of a fingerprint."""
    return F.array_distinct(F.transform(grams, lambda g: g.bitwiseAND((1 << BITS) - 1)))


def as_text(grams: Column) -> Column:
    """The grams of a fingerprint in hexadecimal, joined by spaces: a position, then eight digits of hash."""
    return F.array_join(F.transform(grams, F.hex), " ")


def likeness(own: Column, other: Column) -> Column:
    """Jaccard similarity of two arrays of distinct hashes; two empty ones are alike."""
    shared = F.size(F.array_intersect(own, other))
    return F.when((F.size(own) == 0) & (F.size(other) == 0), 1.0).otherwise(
        shared / (F.size(own) + F.size(other) - shared))


def spliced(text: Column, kept: Column, taken: Column, first: Column, second: Column, gram: int = GRAM,
            window: int = WINDOW) -> Column:
    """The grams of a text made of the beginnings of two others, of which only the seam is hashed anew.

    ``text`` is the new text: the first ``kept`` characters of a text with the fingerprint ``first``,
    then the first ``taken`` of one with the fingerprint ``second``. The result is what :func:`winnow`
    finds in ``text``.
    """
    reach = guarantee(gram, window) - 1
    start = F.greatest(kept - reach, F.lit(0))
    seam = F.substring(text, start + 1, kept - start + F.least(taken, F.lit(reach)))
    # Without characters of either text there is no seam, but a short text is one window.
    seam = F.when(((taken > 0) | (kept <= reach)) & ((kept > 0) | (taken <= reach)), seam)

    def moved(entries: Column, by: Column) -> Column:
        return _let(by.cast("long") * (1 << BITS), lambda by: F.transform(entries, lambda e: e["gram"] + by))

    def within(entries: Column, length: Column) -> Column:
        return _let(length, lambda length: F.filter(entries, lambda e: e["end"] <= length))

    return F.array_distinct(F.concat(moved(within(first, kept), F.lit(0)), moved(winnow(seam, gram, window), start),
                                     moved(within(second, taken), kept)))
