"""Small relational steps used throughout: projection, preview, counts and a global mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_columns(df: DataFrame, *cols: str) -> DataFrame:
    """Project columns by name (Catalyst prunes the rest at the scan)."""
    return df.select(*cols)


def preview(df: DataFrame, order_by: str | list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in a total order (a top-k, never a full sort)."""
    keys = [order_by] if isinstance(order_by, str) else list(order_by)
    return df.orderBy(*keys).limit(n)


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def global_mean(df: DataFrame, col: str) -> Column:
    """The mean of ``col`` over ``df`` as a scalar-subquery column."""
    return df.select(F.avg(col)).scalar()


def explode_tokens(df: DataFrame, key: str, col: str) -> DataFrame:
    """Flatten an array column to ``key, pos, token``, keeping repeats."""
    return df.select(key, F.posexplode(col).alias("pos", "token"))


def attach_predictions(df: DataFrame, preds: DataFrame, key: str = "article_id") -> DataFrame:
    """Put predictions beside the rows they belong to, by key."""
    return df.join(preds, key, "left")
