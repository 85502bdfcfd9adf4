"""Per-group ranking that does not gather a whole group into one task.

A plain ``Window.partitionBy(group)`` sends every row of a group to a single
task.  When one group may hold a large share of the data these operators are
used instead:

* :func:`top_k_per_group` ranks within ``(group, salt)`` first, keeps k rows
  per salt, then ranks the survivors (at most ``salts * k`` per group);
* :func:`dense_rank_desc` and :func:`percent_rank_asc` compute ranks from the
  *distinct values* of each group (a histogram), whose size is bounded by the
  value domain, and join the rank back to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALTS = 32


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    position: str = "position",
    salt_on: Sequence[str] | None = None,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (a total order), numbered 1..k."""
    group = list(group)
    salt_cols = list(salt_on) if salt_on else [c for c in df.columns if c not in group]
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salts)))
    local = Window.partitionBy(*group, "__salt").orderBy(*order)
    survivors = salted.withColumn("__r", F.row_number().over(local)).where(F.col("__r") <= k).drop("__r", "__salt")
    final = Window.partitionBy(*group).orderBy(*order)
    return survivors.withColumn(position, F.row_number().over(final)).where(F.col(position) <= k)


def dense_rank_desc(df: DataFrame, group: Sequence[str], value: str, out: str = "rank") -> DataFrame:
    """``1 + number of distinct values greater than this row's`` within its group; null values get null."""
    group = list(group)
    distinct_values = df.where(F.col(value).isNotNull()).select(*group, value).distinct()
    w = Window.partitionBy(*group).orderBy(F.col(value).desc())
    ranks = distinct_values.withColumn(out, F.dense_rank().over(w))
    ranks = ranks.select(*[F.col(c).alias(f"__r_{c}") for c in group], F.col(value).alias("__r_v"), out)
    cond = F.col(value) == F.col("__r_v")
    for c in group:
        cond = cond & F.col(c).eqNullSafe(F.col(f"__r_{c}"))
    return df.join(ranks, cond, "left").select(*df.columns, out)


def percent_rank_asc(df: DataFrame, group: Sequence[str], value: str, out: str = "pct") -> DataFrame:
    """``(rows of the group strictly below this value) / (group rows - 1)``, 0 for a single row.

    Null values are not ranked (their ``out`` is null) and do not count.
    """
    group = list(group)
    hist = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy(*group)
    hist = hist.select(
        *group,
        value,
        F.coalesce(F.sum("__c").over(w), F.lit(0)).alias("__below"),
        F.sum("__c").over(total).alias("__n"),
    )
    pct = F.when(F.col("__n") <= 1, F.lit(0.0)).otherwise(F.col("__below") / (F.col("__n") - 1))
    hist = hist.select(*[F.col(c).alias(f"__h_{c}") for c in group], F.col(value).alias("__h_v"), pct.alias(out))
    cond = F.col(value).eqNullSafe(F.col("__h_v"))
    for c in group:
        cond = cond & F.col(c).eqNullSafe(F.col(f"__h_{c}"))
    return df.join(hist, cond, "left").select(*df.columns, out)
