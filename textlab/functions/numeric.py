"""Numeric expressions with exact, documented rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_rint2(fraction: Column) -> Column:
    """``rint(10000 * fraction) / 100``: a percentage with two decimals, halves to even.

    ``round`` and ``bround`` work in decimal and give 1.02 for 1.015; ``rint`` works on
    the double, as the accuracy report expects.
    """
    return F.rint(F.lit(10000.0) * fraction) / F.lit(100.0)
