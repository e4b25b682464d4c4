"""Joining linked rows within one task."""

from __future__ import annotations

import numpy as np


def smallest_reachable(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking row ``a[i]`` with row ``b[i]``: the smallest row each can reach.

    ``label`` holds the labels so far; start with each row's own number.
    """
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, label):
            return label
        label = new
