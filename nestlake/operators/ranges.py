"""Runs of consecutive numbers, and exact quantiles, without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Numbers of a bucket, and ranges that a value is narrowed by at a time, as powers of two.
BUCKET_BITS = 16


def _join_touching(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Runs ``(first, last)`` of the same ``keys`` as one where the next begins right after the last number."""
    order = Window.partitionBy(*keys).orderBy("first")
    before = F.lag("last").over(order)
    runs = runs.withColumn("__new", F.when(before.isNull(), 1).when(before == F.col("first") - 1, 0).otherwise(1))
    runs = runs.withColumn("__run", F.sum("__new").over(order))
    return runs.groupBy(*keys, "__run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("__run")


def consecutive_runs(df: DataFrame, keys: Sequence[str], number: str) -> DataFrame:
    """The longest runs of consecutive numbers for each value of ``keys``, as ``(*keys, first, last)``.

    Numbers are joined to runs within buckets of 65,536.  Only runs that touch
    the edge of their bucket, at most two of each, are then joined across buckets.
    """
    keys = list(keys)
    bucket = F.shiftright(number, BUCKET_BITS)
    numbers = df.where(F.col(number).isNotNull()).select(*keys, bucket.alias("__bucket"), F.col(number).alias("first")).distinct()
    runs = _join_touching(numbers.withColumn("last", F.col("first")), [*keys, "__bucket"])
    within = F.lit((1 << BUCKET_BITS) - 1)
    at_edge = (F.col("first").bitwiseAND(within) == 0) | (F.col("last").bitwiseAND(within) == within)
    inner = runs.where(~at_edge).drop("__bucket")
    return inner.unionByName(_join_touching(runs.where(at_edge).drop("__bucket"), keys))


def exact_quantile(df: DataFrame, keys: Sequence[str], value: str, percent: int, out: str) -> DataFrame:
    """``(*keys, out)``: the least value of each group that at least ``percent`` % of its rows don't exceed.

    ``value`` is a 64-bit whole number, and null values don't count.  Each of four
    steps counts a group's rows in at most 65,536 ranges and keeps the range
    that the quantile lies in, so no task sorts a whole group.  The input is read
    once for each step.
    """
    keys = list(keys)
    rows = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("__v"))
    # The range found so far, and how many of the rows in it the quantile must cover.
    goal = rows.groupBy(*keys).agg(F.expr(f"({percent} * count(1) + 99) div 100").alias("__left"))
    found: Column | None = None
    for shift in range(64 - BUCKET_BITS, -1, -BUCKET_BITS):
        inside = rows.withColumn("__range", F.shiftright("__v", shift))
        if found is not None:
            inside = inside.withColumn("__above", F.shiftright("__v", shift + BUCKET_BITS))
            inside = inside.join(goal.select(*keys, F.col("__range").alias("__above")), [*keys, "__above"], "left_semi")
        counts = inside.groupBy(*keys, "__range").agg(F.count(F.lit(1)).alias("__n"))
        covered = F.sum("__n").over(Window.partitionBy(*keys).orderBy("__range"))
        counts = counts.withColumn("__covered", covered).join(goal.select(*keys, "__left"), keys)
        hit = (F.col("__covered") >= F.col("__left")) & (F.col("__covered") - F.col("__n") < F.col("__left"))
        goal = counts.where(hit).select(*keys, "__range", (F.col("__left") - F.col("__covered") + F.col("__n")).alias("__left"))
        found = F.col("__range")
    return goal.select(*keys, found.alias(out))
