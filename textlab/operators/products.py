"""The texts whose weighted words agree best with those of each search.

A score is the sum over shared terms of the product of both weights. Searches and texts are dealt into
blocks and every block of searches meets every block of texts in a task of its own, which keeps only the
best of each search. So all scores are seen, but none of the others is ever stored or sent.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlab.operators.ranking import top_k_per_group

BLOCK = 20_000  # searches or texts that a task holds at once
STRETCH = 64
ENTRIES = ["terms", "weights"]


def _flat(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, term and weight of every entry, row by row."""
    own = np.repeat(np.arange(len(rows)), rows["terms"].map(len).to_numpy(int))
    return own, np.concatenate(rows["terms"].to_list()), np.concatenate(rows["weights"].to_list())


def _best(scores: np.ndarray, k: int, slack: float) -> np.ndarray:
    """Places of the ``k`` largest positive scores, and of others within ``slack`` of the least of them."""
    least = 0.0
    if len(scores) > k * STRETCH:
        # The k-th largest of the maxima of stretches is a score that k places reach.
        maxima = np.maximum.reduceat(scores, np.arange(0, len(scores), STRETCH))
        least = np.partition(maxima, len(maxima) - k)[len(maxima) - k] - slack
    found = np.flatnonzero(scores >= least) if least > 0 else np.flatnonzero(scores)
    if len(found) > k:
        own = scores[found]
        found = found[own >= np.partition(own, len(own) - k)[len(own) - k] - slack]
    return found


def best_products(searches: DataFrame, texts: DataFrame, k: int, digits: int, block: int = BLOCK) -> DataFrame:
    """``search_id, rank, match_id, score`` of the ``k`` texts with the largest positive scores for each search.

    ``searches`` has ``search_id`` and ``texts`` has ``match_id``, both with the arrays ``terms``, ascending and
    without repeats, and ``weights``, none of them negative. Both should be written tables. Scores are summed in
    the order of terms. Those that are equal to ``digits`` decimals are ranked by ``match_id``.
    """
    text_blocks, search_blocks = texts.count() // block + 1, searches.count() // block + 1
    blocks = ["search_block", "text_block"]

    def dealt(rows: DataFrame, key: str, own: str, many: int, other: str, others: int) -> DataFrame:
        # Names of their own keep both sides apart when they come from one table.
        return rows.select(key, *[F.col(x).alias(f"{own}_{x}") for x in ENTRIES],
                           F.pmod(F.xxhash64(key), F.lit(many)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def score(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = {"search_id": [], "match_id": [], "score": []}
        if not len(asked) or not len(held):
            return pd.DataFrame(out)
        asked.columns, held.columns = (["search_id", *ENTRIES, *blocks], ["match_id", *ENTRIES, *blocks])
        asked, held = (x[x["terms"].map(len) > 0] for x in (asked, held))
        if len(asked) and len(held):
            ids = held["match_id"].to_numpy()
            places, terms, weights = _flat(held)
            codes, known = pd.factorize(terms)
            order = np.argsort(codes, kind="stable")
            places, weights = places[order], weights[order]
            starts = np.searchsorted(codes[order], np.arange(len(known) + 1))
            rows, terms, factors = _flat(asked)
            codes = pd.Index(known).get_indexer(terms)
            ends = np.searchsorted(rows, np.arange(len(asked) + 1))
            for i, search in enumerate(asked["search_id"].to_numpy()):
                scores = np.zeros(len(ids))
                for at in range(ends[i], ends[i + 1]):
                    if codes[at] >= 0:
                        of_term = slice(starts[codes[at]], starts[codes[at] + 1])
                        scores[places[of_term]] += weights[of_term] * factors[at]
                found = _best(scores, k, 10.0 ** -digits)
                found = found[np.lexsort((ids[found], -np.round(scores[found], digits)))][:k]
                out["search_id"].append(np.full(len(found), search))
                out["match_id"].append(ids[found])
                out["score"].append(scores[found])
        return pd.DataFrame({name: np.concatenate(parts) if parts else [] for name, parts in out.items()})

    met = (dealt(searches, "search_id", "search_block", search_blocks, "text_block", text_blocks).groupBy(*blocks)
           .cogroup(dealt(texts, "match_id", "text_block", text_blocks, "search_block", search_blocks).groupBy(*blocks))
           .applyInPandas(score, "search_id long, match_id long, score double"))
    ranked = top_k_per_group(met.withColumn("_rounded", F.round("score", digits)), ["search_id"],
                             [F.desc("_rounded"), F.asc("match_id")], k)
    return ranked.select("search_id", "rank", "match_id", "score")
