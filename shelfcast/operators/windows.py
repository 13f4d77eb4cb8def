"""Window operators over ordered partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in cols]


def add_lags(df: DataFrame, column: str, keys: Sequence[str], order: Sequence[str | Column],
             offsets: Sequence[int], prefix: str = "lag_") -> DataFrame:
    """For each offset k add ``<prefix><k>``: ``column`` k rows earlier in its partition.

    Offsets count rows, not periods; 0 copies the value and a negative
    offset looks ahead.  All lags share one window, so Spark sorts once.
    Order columns are required: without them row order is arbitrary.  With
    no keys every row would land in one task, so keys are required too.
    """
    if not order:
        raise ValueError("lags need order columns")
    if not keys:
        raise ValueError("lags need partition columns; one global partition does not scale")
    w = Window.partitionBy(*keys).orderBy(*_order(order))
    cols = {}
    for k in offsets:
        k = int(k)
        cols[f"{prefix}{k}"] = F.lag(F.col(column), k).over(w) if k else F.col(column)
    return df.withColumns(cols)
