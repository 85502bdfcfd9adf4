"""Reproducible parts of a table, chosen by a hash of the row's key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_remainder(key: str | Column, parts: int) -> Column:
    """The part, from 0 to ``parts - 1``, that a row falls in by the CRC-32 of its key as text."""
    return F.pmod(F.crc32(F.col(key).cast("string") if isinstance(key, str) else key.cast("string")), F.lit(parts))


def bounded_sample(rows: DataFrame, key: str, most: int, by: str | None = None) -> DataFrame:
    """About ``most`` rows, or as many for each value of ``by``; all rows if there are no more.

    The share to keep comes from a count.  Whether a row is kept depends on its
    key alone, so the same rows are kept however the table is partitioned.
    """
    lot = F.pmod(F.xxhash64(F.col(key), F.lit(17)), F.lit(1_000_000))
    if by is None:
        n = rows.count()
        return rows if n <= most else rows.where(lot < int(1_000_000 * most / n))
    share = F.lit(1_000_000)
    for value, n in rows.groupBy(by).count().collect():
        if n > most:
            share = F.when(F.col(by).eqNullSafe(F.lit(value)), int(1_000_000 * most / n)).otherwise(share)
    return rows.where(lot < share)


def frequent_from(counts: DataFrame, most: int, n: str = "n") -> int:
    """The least power of two that at most ``most`` rows have for a count ``n``."""
    power = F.floor(F.log2(n)).cast("int").alias("power")
    total, least = 0, 1 << 62
    for row in counts.groupBy(power).count().orderBy(F.desc("power")).collect():  # a row for each power of two
        total += row["count"]
        if total > most:
            break
        least = 1 << row.power
    return least
