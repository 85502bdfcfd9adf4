"""Per-key ordered operations that stay parallel when one key is huge.

``Window.partitionBy(key).orderBy(ts)`` sends every row of a key to one task,
so a key holding a third of the data becomes one straggler task.  These
operators split each key's timeline into time buckets, apply the window
within ``(key, bucket)`` (hot keys spread over many tasks), and then repair
the bucket boundaries from a small per-``(key, bucket)`` summary whose size is
bounded by the time span, not by the number of rows.

Inputs are expected to hold one row per ``(key, order)`` (e.g. distinct load
stamps of a document id).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 86_400


def _bucket(order: str, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(order)) / F.lit(bucket_seconds * 1_000_000)).cast("bigint")


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def with_previous(
    df: DataFrame,
    key: str | Sequence[str],
    order: str,
    value: str | None = None,
    out: str = "prev",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    reverse: bool = False,
) -> DataFrame:
    """Add ``out``: the ``value`` (default: ``order``) of the previous row of the same key.

    With ``reverse=True`` it is the next row's value instead.  ``order`` must
    be a timestamp column.
    """
    keys = _keys(key)
    value = value or order
    b = "__bucket"
    data = df.withColumn(b, _bucket(order, bucket_seconds))
    ordering = F.col(order).desc() if reverse else F.col(order).asc()
    inner = Window.partitionBy(*keys, b).orderBy(ordering)
    data = data.withColumn("__inner", F.lag(value).over(inner))
    edge = F.max_by(value, order) if not reverse else F.min_by(value, order)
    summary = data.groupBy(*keys, b).agg(edge.alias("__edge"))
    outer = Window.partitionBy(*keys).orderBy(F.col(b).desc() if reverse else F.col(b).asc())
    summary = summary.select(*keys, b, F.lag("__edge").over(outer).alias("__carry"))
    first_in_bucket = F.row_number().over(inner) == 1
    data = data.withColumn("__first", first_in_bucket)
    joined = data.join(summary, [*keys, b])
    result = F.when(F.col("__first"), F.col("__carry")).otherwise(F.col("__inner"))
    return joined.withColumn(out, result).drop(b, "__inner", "__carry", "__first")


def with_running_max(
    df: DataFrame,
    key: str | Sequence[str],
    order: str,
    value: str,
    out: str = "running_max",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``out``: the greatest non-null ``value`` over the key's rows up to this one."""
    keys = _keys(key)
    b = "__bucket"
    data = df.withColumn(b, _bucket(order, bucket_seconds))
    inner = Window.partitionBy(*keys, b).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    data = data.withColumn("__inner", F.max(value).over(inner))
    summary = data.groupBy(*keys, b).agg(F.max(value).alias("__bmax"))
    before = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, b, F.max("__bmax").over(before).alias("__carry"))
    joined = data.join(summary, [*keys, b])
    return joined.withColumn(out, F.greatest("__inner", "__carry")).drop(b, "__inner", "__carry")


def with_neighbours(
    df: DataFrame,
    key: str | Sequence[str],
    order: str,
    prev: str = "prev",
    next_: str = "next",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add the previous and the next ``order`` value of the same key in one pass."""
    keys = _keys(key)
    b = "__bucket"
    data = df.withColumn(b, _bucket(order, bucket_seconds))
    inner = Window.partitionBy(*keys, b).orderBy(order)
    data = data.select(
        "*",
        F.lag(order).over(inner).alias("__lag"),
        F.lead(order).over(inner).alias("__lead"),
    )
    summary = data.groupBy(*keys, b).agg(F.min(order).alias("__first"), F.max(order).alias("__last"))
    outer = Window.partitionBy(*keys).orderBy(b)
    summary = summary.select(
        *keys, b,
        F.lag("__last").over(outer).alias("__carry_prev"),
        F.lead("__first").over(outer).alias("__carry_next"),
    )
    joined = data.join(summary, [*keys, b])
    return joined.select(
        *df.columns,
        F.coalesce("__lag", "__carry_prev").alias(prev),
        F.coalesce("__lead", "__carry_next").alias(next_),
    )


def with_next_flagged(
    df: DataFrame,
    key: str | Sequence[str],
    order: str,
    flag: str,
    tiebreak: str | None = None,
    out: str = "next_flagged",
    ordinal: str = "ordinal",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add each row's 1-based position in its key's order and the key's next row whose ``flag`` holds.

    ``out`` is a struct ``(order, tiebreak, ordinal)`` of the first later row
    (by ``order``, then ``tiebreak``) of the same key with a true ``flag``, or
    null when there is none.  Rows are ordered by ``order`` (a timestamp, not
    null) and ``tiebreak``; keys may be null and count as one value.
    """
    keys = _keys(key)
    sort = [order] + ([tiebreak] if tiebreak else [])
    b = "__bucket"
    data = df.withColumn(b, _bucket(order, bucket_seconds))
    inner = Window.partitionBy(*keys, b).orderBy(*sort)
    data = data.withColumn("__rn", F.row_number().over(inner))
    marked = F.when(F.col(flag), F.struct(*[F.col(c) for c in sort], F.col("__rn").alias("rn")))
    # Later rows are looked up in descending order: a frame that only grows costs
    # one step a row, one that shrinks is computed anew for each.
    later = Window.partitionBy(*keys, b).orderBy(F.desc("__rn")).rowsBetween(Window.unboundedPreceding, -1)
    data = data.withColumn("__inner", F.min(marked).over(later))
    summary = data.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("__n"), F.min(marked).alias("__first"))
    outer = Window.partitionBy(*keys).orderBy(b)
    summary = summary.select(
        *[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)],
        F.col(b).alias("__b"),
        F.coalesce(F.sum("__n").over(outer.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__before"),
        "__first",
    )
    carry = summary.select(
        "*",
        F.min(F.when(
            F.col("__first").isNotNull(),
            F.struct(*[F.col("__first")[c] for c in sort], (F.col("__before") + F.col("__first.rn")).alias("rn")),
        ))
        .over(Window.partitionBy(*[f"__k{i}" for i in range(len(keys))]).orderBy(F.desc("__b")).rowsBetween(Window.unboundedPreceding, -1))
        .alias("__carry"),
    )
    cond = [F.col(k).eqNullSafe(F.col(f"__k{i}")) for i, k in enumerate(keys)] + [F.col(b) == F.col("__b")]
    joined = data.join(carry, cond)
    local = F.struct(*[F.col("__inner")[c].alias(c) for c in sort], (F.col("__before") + F.col("__inner.rn")).alias(ordinal))
    carried = F.struct(*[F.col("__carry")[c].alias(c) for c in sort], F.col("__carry.rn").alias(ordinal))
    nxt = F.when(F.col("__inner").isNotNull(), local).when(F.col("__carry.rn").isNotNull(), carried)
    return joined.select(*df.columns, (F.col("__before") + F.col("__rn")).alias(ordinal), nxt.alias(out))
