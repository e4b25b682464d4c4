"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    """Sort order of a row: by its exact values first, then by its doubles to six digits."""
    exact = tuple((x is None, str(type(x)), x if x is not None else 0) for x in row if not isinstance(x, float))
    return exact, tuple(float(f"{x:.6g}") for x in row if isinstance(x, float))


def same(x, y) -> bool:
    """Equal values; doubles may differ by the order in which they were summed."""
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
    return x == y


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_rows, duck_rows, name: str = ""):
    a, b = normalise(spark_rows), normalise(duck_rows)
    assert len(a) == len(b), f"{name}: {len(a)} rows from Spark, {len(b)} from SQL"
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(map(same, x, y)), f"{name}: first difference\n spark={x}\n sql  ={y}"
