"""Scalar helpers: unit conversion and load stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Load stamp used when a job is not given one, so that reruns are reproducible.
DEFAULT_RUN_TS = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def scale_round(col: Column | str, divide: float = 10.0, digits: int = 2) -> Column:
    """``col / divide`` rounded half up to ``digits`` places (e.g. dm to m)."""
    col = F.col(col) if isinstance(col, str) else col
    return F.round(col / F.lit(float(divide)), digits)


def stamp_column(run_ts: dt.datetime | None = None) -> Column:
    """One load instant, the same on every row of a run."""
    ts = run_ts or DEFAULT_RUN_TS
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return F.lit(ts).cast("timestamp")


def stamp(df: DataFrame, run_ts: dt.datetime | None = None, name: str = "dtinsert") -> DataFrame:
    """Add (or replace) the load-stamp column."""
    return df.withColumn(name, stamp_column(run_ts))
