"""Stretches of steady voting: where a petition's pace changed.

A petition's hours are divided so that the votes are explained best by one rate per stretch, while every
further stretch costs a fixed price. The best division comes from dynamic programming over the hours in
which the votes start or stop; a cut anywhere else is never better.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlab.functions.time import MICROS_PER_HOUR, utc_midnight_micros
from textlab.operators.votes import VOTING_DAYS

PRICE = 10.0  # of a stretch
TIE = 1e-6  # totals this close to the smallest are equal


def stretches(counts: np.ndarray, price: float = PRICE) -> list[tuple[int, int]]:
    """``first hour, hour after the last`` of each stretch that divides the hourly ``counts`` best.

    A stretch of h hours with n votes costs ``price - n * ln(n / h)``. Of equal totals the division with the
    fewest stretches wins, then the one with the earliest first cut, second cut and so on.
    """
    voted = np.flatnonzero(counts)
    cuts = np.unique(np.concatenate([[0, len(counts)], voted, voted + 1]))
    before = np.concatenate([[0], np.cumsum(counts)])[cuts].astype(np.float64)
    votes, hours = before - before[:, None], (cuts - cuts[:, None]).astype(np.float64)
    cost = np.full(votes.shape, np.inf)  # from one cut (row) to a later one (column)
    later = np.triu(np.ones(votes.shape, bool), 1)
    n = votes[later]
    cost[later] = price - n * np.log(np.maximum(n, 1) / hours[later])
    end = len(cuts) - 1
    best = np.zeros(len(cuts))  # cheapest way from each cut to the end
    for i in range(end - 1, -1, -1):
        best[i] = (cost[i, i + 1:] + best[i + 1:]).min()
    # The same with exactly one, two ... stretches, until the fewest that reach the smallest total.
    exactly = [np.where(np.arange(len(cuts)) == end, 0.0, np.inf)]
    while exactly[-1][0] > best[0] + TIE:
        exactly.append((cost + exactly[-1]).min(axis=1))
    at, spent, found = 0, 0.0, []
    for rest in reversed(exactly[:-1]):
        to = int(np.flatnonzero(spent + cost[at] + rest <= best[0] + TIE)[0])
        found.append((int(cuts[at]), int(cuts[to])))
        at, spent = to, spent + cost[at, to]
    return found


def pace_changes(valid: DataFrame, voting_days: int = VOTING_DAYS) -> DataFrame:
    """``article_id, stretch_no, from_at, to_at, votes, votes_per_hour`` for every petition in ``valid``.

    ``valid`` holds ``article_id, start, voted_at`` of valid votes. Votes are first counted by hour, so a
    petition with very many of them is no larger than others.
    """
    hour = F.floor((F.unix_micros("voted_at") - utc_midnight_micros(F.col("start"))) / MICROS_PER_HOUR).cast("int")
    hourly = valid.groupBy("article_id", "start", hour.alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    petitions = hourly.groupBy("article_id", utc_midnight_micros(F.col("start")).alias("opened")).agg(
        F.collect_list("hour").alias("hours"), F.collect_list("n").alias("counts"))

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for article, opened, hours, counts in zip(*(column.to_pylist() for column in batch.columns)):
                by_hour = np.zeros(voting_days * 24, np.int64)
                by_hour[hours] = counts
                for no, (first, last) in enumerate(stretches(by_hour), 1):
                    votes = int(by_hour[first:last].sum())
                    rows.append((article, no, opened + first * MICROS_PER_HOUR, opened + last * MICROS_PER_HOUR, votes,
                                 votes / (last - first)))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 6, types)],
                                             ["article_id", "stretch_no", "from_at", "to_at", "votes", "votes_per_hour"])

    found = petitions.mapInArrow(divide, "article_id long, stretch_no int, from_at long, to_at long, votes long, "
                                         "votes_per_hour double")
    return found.withColumns({c: F.timestamp_micros(c) for c in ("from_at", "to_at")})
