"""Ordering helpers: deterministic top-k and sort keys.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every task keeps
its own k best rows and only those reach the final merge, so a top-k never
sorts or moves the whole input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def desc(col: str) -> Column:
    """Descending, nulls last."""
    return F.col(col).desc_nulls_last()


def asc(col: str) -> Column:
    """Ascending, nulls last."""
    return F.col(col).asc_nulls_last()


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows under ``order``; list tie-breakers to make it deterministic."""
    return df.orderBy(*order).limit(k)
