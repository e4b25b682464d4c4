"""Packing lengths into sequences of one capacity, working on their histogram alone.

The linear program over configurations (which lengths share a sequence, and how often each such
mix is used) is solved by multiplicative weights: every length has a price, a knapsack dynamic
program finds the configuration worth most at these prices, that configuration is used, and the
prices of the lengths it covered fall against the rest. Rounding down leaves a few pieces for each
configuration; best fit places those. The work depends on the number of distinct lengths, not on
the number of pieces.
"""

from __future__ import annotations

import numpy as np

STEP = 0.5  # share of its scarcest length that one configuration places at a time
RATE = 0.05  # how fast the price of a covered length falls
PER_PRICING = 64  # configurations taken from one run of the dynamic program
NEAR = 0.9995  # configurations worth less than this share of the best one wait for other prices
FEW = 8  # fewer pieces of a length than this are left to best fit


def price_configurations(lengths: np.ndarray, prices: np.ndarray, capacity: int,
                         wanted: int = PER_PRICING) -> list[dict[int, int]]:
    """The mixes of ``lengths`` (any number of each) worth most that fit ``capacity``, best first.

    One knapsack table gives, for every length, the best mix that holds it. ``lengths`` must be
    ascending; a mix maps an index into it to a number.
    """
    worth = np.zeros(capacity + 1)
    pick = np.full(capacity + 1, -1)
    usable = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(int(lengths[0]), capacity + 1):
        k = usable[room]
        values = worth[room - lengths[:k]] + prices[:k]
        best = int(values.argmax())
        if values[best] > worth[room - 1]:
            worth[room], pick[room] = values[best], best
        else:
            worth[room] = worth[room - 1]
    mixes = []
    value = worth[capacity - lengths] + prices
    for start in np.argsort(-value, kind="stable")[:wanted]:
        if value[start] < NEAR * worth[capacity]:
            break
        mix, room = {int(start): 1}, capacity - int(lengths[start])
        while room > 0:
            i = int(pick[room])
            if i < 0:
                room -= 1
                continue
            mix[i] = mix.get(i, 0) + 1
            room -= int(lengths[i])
        mixes.append(mix)
    return mixes


def fractional_configurations(lengths: np.ndarray, counts: np.ndarray,
                              capacity: int) -> list[tuple[dict[int, int], float]]:
    """``(configuration, how often)`` covering all but a few pieces of each length."""
    left = counts.astype(float)
    prices = (lengths / capacity) ** 1.01  # a little more for long pieces: short ones fill gaps at the end
    used: dict[tuple, float] = {}
    while len(open_ := np.flatnonzero(left >= FEW)):
        for mix in price_configurations(lengths[open_], prices[open_], capacity):
            at, many = open_[list(mix)], np.array(list(mix.values()))
            limit = (left[at] / many).min()
            if limit <= 0:
                continue
            amount = limit if limit < 2 * FEW else STEP * limit
            left[at] -= amount * many
            prices[at] *= np.exp(-RATE * amount * many / counts[at])
            key = tuple(sorted(zip(at.tolist(), many.tolist())))
            used[key] = used.get(key, 0.0) + amount
    return [(dict(key), amount) for key, amount in used.items()]


def best_fit(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[dict[int, int]]:
    """Sequences for the remaining pieces, largest first, each into the fullest one with room."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    filled = np.zeros(capacity + 1, np.int64)
    mixes: list[dict[int, int]] = []
    for i in np.flatnonzero(counts)[::-1]:
        size = int(lengths[i])
        for _ in range(int(counts[i])):
            rooms = filled[size:] > 0
            at = int(rooms.argmax())
            if rooms[at]:
                room = size + at
                sequence = by_room[room].pop()
                filled[room] -= 1
            else:
                room, sequence = capacity, len(mixes)
                mixes.append({})
            mixes[sequence][int(i)] = mixes[sequence].get(int(i), 0) + 1
            by_room[room - size].append(sequence)
            filled[room - size] += 1
    return mixes


def packing_plan(histogram: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """``(length -> pieces of it in one sequence, number of such sequences)`` for the whole histogram."""
    if not histogram:
        return []
    lengths = np.array(sorted(histogram), np.int64)
    counts = np.array([histogram[int(x)] for x in lengths], np.int64)
    left = counts.copy()
    plan = []
    for mix, amount in fractional_configurations(lengths, counts, capacity):
        whole = min(int(amount + 1e-9), *(int(left[i] // n) for i, n in mix.items()))
        if whole:
            plan.append((mix, whole))
            for i, n in mix.items():
                left[i] -= whole * n
    plan += [(mix, 1) for mix in best_fit(lengths, left, capacity)]
    return [({int(lengths[i]): n for i, n in mix.items()}, many) for mix, many in plan]
