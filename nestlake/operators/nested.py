"""Unnesting arrays, structs and trees into flat rows.

Outer unnesting (``explode_outer``) keeps a parent whose array is null or
empty as one row with null element columns; inner unnesting (``explode``)
drops it.  Unnesting is a narrow operation: it never shuffles.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestlake.functions.scalars import stamp


def flatten_tree(
    df: DataFrame,
    root: str,
    children: str,
    max_depth: int,
    keep: Sequence[str] = (),
) -> dict[int, DataFrame]:
    """Node rows of a nested tree, one frame per depth (1 is the root).

    Each frame has the ``keep`` columns, ``node`` (the node struct) and
    ``parent`` (the parent node struct, null at the root).  Children of a node
    are unnested with ``explode``, so a node without children yields nothing
    at the next depth.
    """
    levels: dict[int, DataFrame] = {}
    current = df.select(*keep, F.col(root).alias("node"), F.lit(None).alias("parent"))
    levels[1] = current
    for depth in range(2, max_depth + 1):
        current = current.select(
            *keep,
            F.explode(F.col("node").getField(children)).alias("child"),
            F.col("node").alias("parent"),
        ).select(*keep, F.col("child").alias("node"), "parent")
        levels[depth] = current
    return levels


def distinct_by_sorting(df: DataFrame, shuffle_by: Sequence[str]) -> DataFrame:
    """Whole rows once each (nulls compare equal), for rows that far outnumber the documents they come from.

    ``distinct`` holds all different rows of a task in memory, once before the
    shuffle and once after it.  Here rows are shuffled as they come, sorted once and compared with
    their neighbours.  They stay sorted within partitions, from the last column
    to the first.

    Rows equal in ``shuffle_by`` meet in one task.  They should be few, and
    alike: they compress well on the way.
    """
    equal_rows = Window.partitionBy(*reversed(df.columns)).orderBy(F.lit(1))
    numbered = df.repartition(*shuffle_by).withColumn("__copy", F.row_number().over(equal_rows))
    return numbered.where(F.col("__copy") == 1).drop("__copy")


def normalize(df: DataFrame, run_ts: dt.datetime | None = None, shuffle_by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate whole rows (nulls compare equal) and stamp the run.

    Deduplication runs before stamping, on the projected columns only; the
    partial aggregate before the shuffle collapses repeats on the map side.
    With ``shuffle_by``, :func:`distinct_by_sorting` does it in less memory.
    """
    return stamp(distinct_by_sorting(df, shuffle_by) if shuffle_by else df.distinct(), run_ts)
