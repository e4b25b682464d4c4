"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its hashed character n-grams; a linear softmax layer on
top gives the language. Embeddings and layer are trained together by stochastic gradient descent
on a bounded sample of labelled texts per language. Part of the sample is set aside to calibrate the
probabilities, and the lowest probability at which predictions are still reliable enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlab.llm.words import each

BUCKETS = 1 << 13
GRAMS = (1, 2, 3, 4)  # bytes in an n-gram
PART = 1 << 20  # bytes of a text hashed at once
UNKNOWN = "und"

# Digits, punctuation and blanks all count as one kind of gap between words.
GAPS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of all n-grams of ``text``, for one part of it after another."""
    data = np.frombuffer((" " + text.lower() + " ").encode().translate(GAPS), np.uint8)
    for at in range(0, len(data), PART):
        part = data[at:at + PART + max(GRAMS) - 1].astype(np.uint32)
        rolling = np.zeros(len(part), np.uint32)
        for n in range(1, max(GRAMS) + 1):
            rolling = rolling[:len(part) - n + 1] * np.uint32(0x01000193) + part[n - 1:] + np.uint32(n)
            if n in GRAMS:
                mixed = rolling[:PART] * np.uint32(0x9E3779B1)
                yield (mixed >> np.uint32(32 - BUCKETS.bit_length() + 1)).astype(np.int64)


@dataclass
class LanguageModel:
    """Trained weights: each bucket's share in every language's logit, and the rejection threshold."""

    languages: list[str]
    logits: np.ndarray
    bias: np.ndarray
    threshold: float

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """``language, probability, reliable``; texts without a letter are of no known language."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        total, grams = np.zeros(len(self.languages)), 0
        for buckets in gram_buckets(text):
            total += self.logits[buckets].sum(axis=0, dtype=np.float64)
            grams += len(buckets)
        share = _softmax((total / grams + self.bias)[None])[0]
        best = int(share.argmax())
        return self.languages[best], float(share[best]), bool(share[best] >= self.threshold)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def gram_shares(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram buckets found in a text, and each one's share of its n-grams."""
    counts = sum(np.bincount(b, minlength=BUCKETS) for b in gram_buckets(text))
    found = np.flatnonzero(counts)
    return found.astype(np.uint16), (counts[found] / counts.sum()).astype(np.float32)


def _dense(texts: list[tuple[np.ndarray, np.ndarray]], rows: np.ndarray) -> np.ndarray:
    """Some of the texts with one column per bucket."""
    out = np.zeros((len(rows), BUCKETS), np.float32)
    for row, i in zip(out, rows.tolist()):
        row[texts[i][0]] = texts[i][1]
    return out


def train(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, languages: list[str], dims: int = 16,
          epochs: int = 30, rate: float = 20.0, precision: float = 0.99, seed: int = 7) -> LanguageModel:
    """Fits the model to texts (as :func:`gram_shares` gives them) and their language numbers."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(labels))
    held, fit = order[:len(order) // 5], order[len(order) // 5:]
    embed = rng.normal(0, 1 / dims, (BUCKETS, dims)).astype(np.float32)
    layer, bias = np.zeros((dims, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    layer += rng.normal(0, 0.1, layer.shape)
    for epoch in range(epochs):
        step = np.float32(rate * (1 - epoch / epochs))
        for batch in np.array_split(rng.permutation(fit), max(1, len(fit) // 32)):
            x = _dense(texts, batch)
            hidden = x @ embed
            error = _softmax(hidden @ layer + bias)
            error[np.arange(len(batch)), labels[batch]] -= 1
            error /= len(batch)
            slope = error @ layer.T
            layer -= step * 0.05 * (hidden.T @ error)
            bias -= step * 0.01 * error.sum(axis=0)
            embed -= step * (x.T @ slope)
    check = held if len(held) >= 20 else fit  # too few rows to set any aside
    hidden = [_dense(texts, part) @ embed for part in np.array_split(check, len(check) // 256 + 1)]
    raw, truth = np.vstack(hidden) @ layer + bias, labels[check]
    sharpness = np.geomspace(0.05, 20, 60)
    loss = [-np.log(_softmax(raw * s)[np.arange(len(truth)), truth] + 1e-12).mean() for s in sharpness]
    scale = sharpness[int(np.argmin(loss))]
    prob = _softmax(raw * scale)
    sure, right = prob.max(axis=1), prob.argmax(axis=1) == truth
    by_sure = np.argsort(-sure)
    good = np.flatnonzero(np.cumsum(right[by_sure]) >= precision * np.arange(1, len(truth) + 1))
    threshold = float(sure[by_sure[good[-1]]]) if len(good) else 1.0
    return LanguageModel(languages, (embed @ layer * scale).astype(np.float32), bias * scale, threshold)


def fit_language_model(docs: DataFrame, rows_per_language: int = 400, key: str = "doc_id", text: str = "text",
                       lang: str = "lang") -> LanguageModel:
    """Trains on at most about ``rows_per_language`` labelled texts of each language, picked by hash."""
    labelled = docs.select(F.xxhash64(F.col(key)).alias("order"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    labelled = labelled.filter("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 1.0)
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, rows_per_language / sizes[name]))])
    chosen = labelled.filter(F.pmod("order", F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [gram_shares(body) for body in each(batch.column(1))]
            packed = [pa.array([values[i].tobytes() for values in found], pa.binary()) for i in range(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *packed], ["lang", "buckets", "shares"])

    rows = chosen.select("lang", "text").mapInArrow(featurise, "lang string, buckets binary, shares binary").collect()
    rows.sort(key=lambda r: (r["lang"], bytes(r["buckets"]), bytes(r["shares"])))  # whatever order the tasks ended in
    texts = [(np.frombuffer(r["buckets"], np.uint16), np.frombuffer(r["shares"], np.float32)) for r in rows]
    number = {name: i for i, name in enumerate(languages)}
    return train(texts, np.array([number[r["lang"]] for r in rows]), languages)


def predict_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text",
                      keep: dict[str, Column] | None = None) -> DataFrame:
    """``doc_id, lang_pred, score, reliable`` for every row, with the columns of ``keep`` in between.

    ``reliable`` is false where the calibrated probability ``score`` is below the model's threshold.
    Null texts and texts without a letter get ``und`` and 0.
    """
    keep = keep or {}
    source = docs.select(F.col(key).cast("long").alias("doc_id"), *[c.alias(n) for n, c in keep.items()],
                         F.col(text).cast("string").alias("text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(body) for body in each(batch.column(batch.num_columns - 1))]
            columns = [pa.array([x[i] for x in found], t)
                       for i, t in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns],
                                             [*batch.schema.names[:-1], "lang_pred", "score", "reliable"])

    return source.mapInArrow(run, f"{fields}, lang_pred string, score double, reliable boolean")
