"""Jobs over the versions of creature documents in the raw table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from nestlake.operators.versions import (
    change_log,
    duplicate_report,
    latest_projection,
    latest_rows,
    rows_as_of,
    validity_intervals,
)
from nestlake.sources.tables import read_table

DEFAULT_AS_OF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def current_creatures(spark: SparkSession, root: str, columns: Sequence[str | Column] | None = None) -> DataFrame:
    """Current creature documents: each id's rows from its latest load.

    With ``columns`` (names or named expressions), only those are read and exact repeats are not
    collapsed (for jobs counting distinct ids or building per-id sets);
    without, whole rows are returned, deduplicated.
    """
    if columns is None:
        return latest_rows(read_table(spark, root, "creature_raw"))
    return latest_projection(read_table(spark, root, "creature_raw"), columns)


def entity_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """Current snapshot of the raw creature table."""
    return current_creatures(spark, root)


def entity_snapshot_as_of(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The creature table as it stood at ``as_of`` (time travel over load stamps)."""
    return rows_as_of(read_table(spark, root, "creature_raw"), as_of)


def duplicate_document_report(spark: SparkSession, root: str) -> DataFrame:
    """Re-landing per creature id: rows, exact repeats, versions and loads."""
    return duplicate_report(read_table(spark, root, "creature_raw"))


def entity_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Which top-level fields changed at each load of each creature id."""
    return change_log(read_table(spark, root, "creature_raw"))


def entity_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals between content changes of each creature id."""
    return validity_intervals(read_table(spark, root, "creature_raw"))
