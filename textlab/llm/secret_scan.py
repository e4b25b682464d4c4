"""Finding credentials in texts, with column expressions only.

Three patterns find secrets by their form: assignments such as ``token = ...``, access keys and long
hexadecimal strings. Other strings are judged by their randomness: a window slides over each long
string of key characters and its Shannon entropy is kept up to date from the counts of the character
that enters and the one that leaves. Each character class has its own threshold. An allow-list
suppresses random-looking strings that are known to be harmless.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
#: kind -> (pattern, group that must be long enough, its shortest length), in order of report.
PATTERNS = {
    "assign": (ASSIGN, 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    # Starting at the first digit of a run only; shorter runs can't match and aren't listed.
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}+", 0, 24),
}
KEY_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
WINDOW = 20
#: Lowest entropy in bits per character that counts as random, for the first class that fits.
CLASSES = ((r"\A[0-9A-Fa-f-]+\z", 3.0), (r"\A[A-Za-z]+\z", 3.3), (r"\A[A-Za-z0-9]+\z", 3.7), (r"", 3.8))
#: What words hardly ever have: a capital inside, five consonants in a row, or pairs such as "qx" and "vt".
UNLIKE_WORDS = (r"[a-z][A-Z](?![a-z]{2}|[A-Z]+(?![A-Za-z]))|"
                r"(?i:(?>sch|ch|ck|th|hr|ts|[b-df-hj-np-tv-xz]){5}|q[a-km-tv-z]|[jv][b-df-hjkmnp-qs-tv-xz])")
ALLOWED = (
    r"(?i)\A[0-9a-f]{8}-([0-9a-f]{4}-){3}[0-9a-f]{12}\z",  # UUID
    r"(?i)example|sample|dummy|placeholder|changeme|your[_-]",
    r"\Asha(1|256|384|512)-",  # published checksums
    r"\A[0-9_=+/-]+\z",  # dates, telephone numbers and rulers
    rf"\A(?!.*(?:{UNLIKE_WORDS}))[^0-9]*+\z",  # words, paths and names
)


SPAN = "struct<start:int,kind_order:int,end:int,kind:string,value:string>"
BLOCK = 128  # numbers summed up at once, so that long lists take linear time


def _running(numbers: Column, start: Column, join: Callable[[Column, Column], Column]) -> Column:
    """What ``join`` makes of the first, the first two, the first three ... of ``numbers``."""
    def fold(first: Column, values: Column) -> Column:
        state = F.struct(first.alias("last"), F.array().cast("array<int>").alias("all"))

        def add(state: Column, value: Column) -> Column:
            last = join(state["last"], value)
            return F.struct(last.alias("last"), F.array_append(state["all"], last).alias("all"))
        return F.aggregate(values, state, add, lambda state: state["all"])

    def scan(numbers: Column) -> Column:
        places = F.sequence(F.lit(0), F.floor(F.size(numbers) / BLOCK).cast("int"))
        blocks = F.transform(places, lambda i: F.slice(numbers, i * BLOCK + 1, F.lit(BLOCK)))
        return _let(blocks, lambda blocks: _let(
            fold(start, F.transform(blocks, lambda block: F.aggregate(block, start, lambda a, b: join(a, b)))),
            lambda ends: F.flatten(F.transform(
                blocks, lambda block, i: fold(F.when(i > 0, F.get(ends, i - 1)).otherwise(start), block)))))

    return _let(numbers, scan)


def _spans(kind: str, order: int, hits: Column, values: Column, gaps: Column, shortest: int) -> Column:
    """Start and end of every hit in code points, from the texts between the hits."""
    def place(found: Column) -> Column:
        hits, lengths = found["hits"], F.zip_with(
            F.slice(found["gaps"], F.lit(1), F.size(found["hits"])), found["hits"],
            lambda gap, hit: F.char_length(gap) + F.char_length(hit))
        return F.transform(_running(lengths, F.lit(0), lambda a, b: a + b), lambda end, i: F.struct(
            (end - F.char_length(F.get(hits, i))).alias("start"), F.lit(order).alias("kind_order"), end.alias("end"),
            F.lit(kind).alias("kind"), F.get(found["values"], i).alias("value")))

    spans = _let(F.struct(hits.alias("hits"), values.alias("values"), gaps.alias("gaps")), place)
    none = F.array().cast(f"array<{SPAN}>")
    return F.when(F.size(hits) > 0, F.filter(spans, lambda s: F.char_length(s["value"]) >= shortest)).otherwise(none)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any ``window`` characters in a row.

    Entropy is ``log2(window) - sum(c * log2(c)) / window`` over the counts ``c`` in the window, so each
    step only corrects the sum for the two characters that change.
    """
    def weighed(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(0.0)

    # Every character's place in KEY_CHARS beside that of the one it pushes out, so long strings take linear time.
    places = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(KEY_CHARS), c) - 1)
    pushed = F.slice(F.concat(F.array_repeat(F.lit(-1), window), places), F.lit(1), F.size(places))
    steps = F.zip_with(places, pushed, lambda enters, leaves: F.struct(enters.alias("enters"), leaves.alias("leaves")))
    start = F.struct(F.lit(0).alias("n"), F.array_repeat(F.lit(0), len(KEY_CHARS)).alias("counts"), F.lit(0.0).alias("sum"),
                     F.lit(0.0).alias("least"))

    def slide(state: Column, step: Column) -> Column:
        i, enters, leaves = state["n"] + 1, step["enters"], step["leaves"]
        entering, leaving = F.get(state["counts"], enters), F.get(state["counts"], leaves)
        # The same character entering and leaving changes nothing.
        total = F.when(enters == leaves, state["sum"]).otherwise(
            state["sum"] + weighed(entering + 1) - weighed(entering)
            + F.when(leaves >= 0, weighed(leaving - 1) - weighed(leaving)).otherwise(0.0))
        counts = F.transform(state["counts"], lambda c, k: c + (k == enters).cast("int") - (k == leaves).cast("int"))
        least = F.when(i == window, total).when(i > window, F.least(state["least"], total)).otherwise(0.0)
        return F.struct(i.alias("n"), counts.alias("counts"), total.alias("sum"), least.alias("least"))

    return F.aggregate(steps, start, slide, lambda state: F.log2(F.lit(float(window))) - state["least"] / window)


def _random(value: Column, allowed: tuple[str, ...]) -> Column:
    """Whether a candidate string is random enough for its class and not on the allow-list."""
    harmless = reduce(lambda a, b: a | b, (value.rlike(p) for p in allowed), F.lit(False))
    threshold = reduce(lambda rest, c: F.when(value.rlike(c[0]), c[1]).otherwise(rest), reversed(CLASSES[:-1]),
                       F.lit(CLASSES[-1][1]))
    return F.when(harmless, False).otherwise(window_entropy(value) >= threshold)


def _merged(base: Column, entropy: Column, allowed: tuple[str, ...]) -> Column:
    """All ``base`` spans, and the random ones of ``entropy`` that overlap none of them, sorted."""
    far = 2**31 - 1

    def choose(spans: Column) -> Column:
        found = F.transform(spans, lambda s: F.when(s["kind"] != "entropy", s["end"]).otherwise(0))
        behind = F.transform(F.reverse(spans), lambda s: F.when(s["kind"] != "entropy", s["start"]).otherwise(far))
        last_end = _running(found, F.lit(0), F.greatest)
        next_start = F.reverse(_running(behind, F.lit(far), F.least))
        free = F.zip_with(last_end, next_start, lambda end, start: F.struct(end.alias("end"), start.alias("start")))
        return _let(free, lambda free: F.filter(spans, lambda s, i: (s["kind"] != "entropy") | (
            (F.get(free, i)["end"] <= s["start"]) & (F.get(free, i)["start"] >= s["end"]) & _random(s["value"], allowed))))

    return F.when(F.size(entropy) > 0, _let(F.array_sort(F.concat(base, entropy)), choose)).otherwise(F.array_sort(base))


def secret_spans(docs: DataFrame, text: str = "text", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """The rows of ``docs`` with ``secrets``: an array of ``start, kind_order, end, kind, value``, sorted.

    Positions count code points, the end is exclusive. Spans of kind ``entropy`` never overlap those
    that a pattern found. Null texts hold no secrets. A column ``secrets`` of ``docs`` is replaced.
    """
    own = "_secret"  # begins the names of columns on the way
    while any(c.lower().startswith(own) for c in docs.columns):
        own = "_" + own
    body = F.coalesce(F.col(text), F.lit(""))
    patterns = {**PATTERNS, "entropy": (CANDIDATE, 0, WINDOW)}
    found = docs.withColumns({f"{own}_{k}_hits": F.regexp_extract_all(body, F.lit(p), F.lit(0))
                              for k, (p, _, _) in patterns.items()})
    # Most texts hold none, and are not split.
    found = found.withColumns({f"{own}_{k}_gaps": F.when(F.size(f"{own}_{k}_hits") > 0, F.split(body, p, -1))
                               for k, (p, _, _) in patterns.items()})
    values = F.when(F.size(f"{own}_assign_hits") > 0, F.regexp_extract_all(body, F.lit(ASSIGN), F.lit(2)))
    found = found.withColumn(f"{own}_assign_values", values)
    found = found.withColumns({
        f"{own}_{k}": _spans(k, i, F.col(f"{own}_{k}_hits"),
                             F.col(f"{own}_assign_values" if group else f"{own}_{k}_hits"),
                             F.col(f"{own}_{k}_gaps"), shortest)
        for i, (k, (_, group, shortest)) in enumerate(patterns.items())})
    base = F.concat(*(F.col(f"{own}_{k}") for k in PATTERNS))
    others = [c for c in docs.columns if c != "secrets"]
    return found.select(*others, _merged(base, F.col(f"{own}_entropy"), allowed).alias("secrets"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
