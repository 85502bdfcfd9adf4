"""Versions of re-landed documents: current rows, time travel, history.

A raw table keeps every landing of a document: exact repeats, changed
versions, and several rows sharing one load stamp.  The operators here never
window over a document id (one id may hold a large share of all rows):
latest stamps come from a combinable ``max`` aggregate joined back on
``(id, stamp)``, and ordered history uses :mod:`nestlake.operators.sequence`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestlake.operators.sequence import with_neighbours, with_previous, with_running_max


def latest_rows(df: DataFrame, key: str = "id", order: str = "dtinsert") -> DataFrame:
    """Each key's rows from its greatest ``order`` value, exact repeats collapsed.

    The per-key maximum is a partial (map-side) aggregate, and the join back is
    on ``(key, order)``, so a key with many loads spreads over many tasks.
    Adaptive execution broadcasts the maximum table only if it measures small.
    """
    latest = df.groupBy(key).agg(F.max(order).alias(order))
    return df.join(latest, [key, order], "left_semi").distinct().select(*df.columns)


def latest_projection(df: DataFrame, columns: Sequence[str | Column], key: str = "id", order: str = "dtinsert") -> DataFrame:
    """``columns`` of each key's rows from its latest load, without collapsing repeats.

    For jobs that count distinct keys or build per-key sets, exact repeats do
    not change the answer, so the whole-row deduplication of
    :func:`latest_rows` (which must read and shuffle every column) is skipped
    and the scan is pruned to ``columns``.

    A column may be a named expression.  It is computed in the scan, so that
    its value is shuffled and not the document it is taken from.  The rows are merged
    with their latest stamps at every size and stay partitioned by ``(key, order)``.
    """
    latest = df.groupBy(key).agg(F.max(order).alias(order))
    rows = df.select(key, order, *(c for c in columns if not isinstance(c, str) or c not in (key, order)))
    return rows.join(latest.hint("merge"), [key, order]).select(*df.select(*columns).columns)


def row_fingerprint(df: DataFrame) -> F.Column:
    """SHA-256 of a row's JSON with nulls written out: equal exactly when the rows are equal."""
    return F.sha2(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}), 256)


def rows_as_of(df: DataFrame, as_of: dt.datetime, key: str = "id", order: str = "dtinsert") -> DataFrame:
    """The table as it stood at ``as_of``: latest rows among those stamped no later."""
    return latest_rows(df.where(F.col(order) <= F.lit(as_of)), key, order)


def duplicate_report(df: DataFrame, key: str = "id", order: str = "dtinsert") -> DataFrame:
    """Per key: rows, exact repeats, distinct versions (ignoring the stamp) and loads.

    Each row is reduced in the scan to a fingerprint of the whole row and one
    of its content without the stamp, so the aggregates shuffle small tuples
    instead of documents.
    """
    content = [c for c in df.columns if c != order]
    full_fp = F.sha2(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}), 256)
    content_fp = F.sha2(F.to_json(F.struct(*content), {"ignoreNullFields": "false"}), 256)
    per_row = df.select(key, order, full_fp.alias("__row"), content_fp.alias("__content")).groupBy(
        key, order, "__row", "__content"
    ).agg(F.count(F.lit(1)).alias("__n"))
    by_key = per_row.groupBy(key).agg(
        F.sum("__n").alias("n_rows"),
        F.count(F.lit(1)).alias("__distinct_rows"),
        F.countDistinct("__content").alias("n_versions"),
        F.countDistinct(order).alias("n_stamps"),
        F.min(order).alias("first_stamp"),
        F.max(order).alias("last_stamp"),
    )
    return by_key.select(
        key,
        F.col("n_rows").cast("bigint"),
        (F.col("n_rows") - F.col("__distinct_rows")).cast("bigint").alias("n_exact_repeats"),
        "n_versions",
        "n_stamps",
        "first_stamp",
        "last_stamp",
    )


def _fingerprint(value: F.Column) -> F.Column:
    # SHA-256 of the JSON text with nulls written out: equal exactly when the values are equal.
    return F.sha2(F.to_json(F.struct(value.alias("v")), {"ignoreNullFields": "false"}), 256)


def _set_summary(digest: F.Column, among: F.Column) -> F.Column:
    # Size and two independent hashes of a set of distinct digests; unlike a
    # collected set, it stays a few bytes however many members there are.
    first, second = F.xxhash64(digest), F.xxhash64(F.lit("second"), digest)
    return F.struct(
        F.count(F.when(among, 1)).alias("n"),
        F.bit_xor(F.when(among, first)).alias("first"),
        F.bit_xor(F.when(among, second)).alias("second"),
    )


def _value_sets(df: DataFrame, key: str, order: str, columns: list[str]) -> DataFrame:
    # A summary of each column's set of values per (key, stamp).  Values become
    # digests in the scan and repeats are combined before the shuffle.
    values = F.array(*[F.struct(F.lit(c).alias("column"), _fingerprint(F.col(c)).alias("digest")) for c in columns])
    distinct = df.select(key, order, F.explode(values).alias("__v")).select(
        key, order, F.col("__v.column").alias("__column"), F.col("__v.digest").alias("__digest")
    ).groupBy(key, order, "__column", "__digest").agg(F.count(F.lit(1)).alias("__n"))
    rows = F.sum(F.when(F.col("__column") == columns[0], F.col("__n"))).alias("n_rows_at_stamp")
    sets = [_set_summary(F.col("__digest"), F.col("__column") == c).alias(c) for c in columns]
    return distinct.groupBy(key, order).agg(rows, *sets)


def _renamed(df: DataFrame, suffix: str, keep: list[str]) -> DataFrame:
    return df.select(*[F.col(c).alias(c if c in keep else c + suffix) for c in df.columns])


def change_log(df: DataFrame, key: str = "id", order: str = "dtinsert") -> DataFrame:
    """Which columns changed at each load of each key, against the previous load."""
    columns = sorted(c for c in df.columns if c not in (key, order))
    sets = _value_sets(df, key, order, columns)
    prev_order = "prev_" + order
    stamps = with_previous(sets.select(key, order), key, order, out=prev_order).where(F.col(prev_order).isNotNull())
    prev = _renamed(sets, "__prev", [key]).withColumnRenamed(order + "__prev", prev_order)
    joined = stamps.join(sets, [key, order]).join(prev, [key, prev_order])
    flags = [F.when(F.col(c) != F.col(c + "__prev"), F.lit(c)) for c in columns]
    changed = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return joined.select(key, order, prev_order, changed.alias("changed_fields"), "n_rows_at_stamp")


def content_runs(df: DataFrame, key: str = "id", order: str = "dtinsert") -> DataFrame:
    """Every load of each key with the start of its run of loads with equal content.

    A load's content is the set of its distinct rows (ignoring the stamp),
    kept as a size and two hashes of the rows' digests; a run starts where
    these differ from the previous load's.  Returns the key, the load's stamp,
    ``next`` (the stamp after it), ``valid_from`` (the run's first stamp),
    ``n_contents`` (distinct rows) and ``n_rows``.
    """
    row = row_fingerprint(df.drop(order)).alias("__digest")
    content = df.select(key, order, row).groupBy(key, order, "__digest").agg(F.count(F.lit(1)).alias("__n")).groupBy(key, order).agg(
        _set_summary(F.col("__digest"), F.lit(True)).alias("__fp"), F.sum("__n").alias("n_rows")
    )
    stamps = with_neighbours(content, key, order, prev="__prev", next_="next")
    prev = content.select(key, F.col(order).alias("__prev"), F.col("__fp").alias("__prev_fp"))
    with_prev = stamps.join(prev, [key, "__prev"], "left")
    changed = F.col("__prev").isNull() | (F.col("__fp") != F.col("__prev_fp"))
    starts = with_prev.select(
        key, order, "next", F.col("__fp.n").alias("n_contents"), "n_rows", F.when(changed, F.col(order)).alias("__start")
    )
    return with_running_max(starts, key, order, "__start", out="valid_from").drop("__start")


def validity_intervals(df: DataFrame, key: str = "id", order: str = "dtinsert") -> DataFrame:
    """Slowly changing history: one interval per run of loads with equal content."""
    return content_runs(df, key, order).groupBy(key, "valid_from").agg(
        F.max_by("next", order).alias("valid_to"),
        F.max("n_contents").cast("bigint").alias("n_contents"),
        F.count(F.lit(1)).alias("n_stamps"),
    ).select(
        key, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "n_contents", "n_stamps"
    )


def upsert_latest(
    current: DataFrame, incoming: DataFrame, key: str = "id", order: str = "dtinsert", tiebreak: str | None = None
) -> DataFrame:
    """Merge ``incoming`` into ``current`` keeping each key's newest row.

    Ties on ``order`` go to the incoming row; among incoming rows, to the
    greater ``tiebreak``.  Winners are found by key and rank alone, and whole
    rows are then looked up among them: sorting or merging rows would spill
    them to disk.  Only rows that share the winning rank are aggregated, to keep
    one of them.  Both tables are read twice and must give the same rows each time.
    """
    cols = current.columns
    none = F.lit(None).cast("bigint")
    t = F.col(tiebreak).cast("bigint") if tiebreak else none
    both = current.select(*cols, F.struct(F.col(order), F.lit(0).alias("p"), none.alias("t")).alias("__rank")).unionByName(
        incoming.select(*cols, F.struct(F.col(order), F.lit(1).alias("p"), t.alias("t")).alias("__rank"))
    )
    ranks = both.groupBy(F.col(key).alias("__k"), "__rank").agg(F.count(F.lit(1)).alias("__n"))
    newest = ranks.groupBy("__k").agg(F.max(F.struct("__rank", "__n")).alias("__newest"))
    newest = newest.select("__k", F.col("__newest.__rank").alias("__top"), F.col("__newest.__n").alias("__n"))
    found = both.join(newest.hint("shuffle_hash"), F.col(key).eqNullSafe(F.col("__k")) & (F.col("__rank") == F.col("__top")))
    tied = found.where(F.col("__n") > 1).groupBy("__k").agg(F.max_by(F.struct(*cols), "__rank").alias("row"))
    return found.where(F.col("__n") == 1).select(*cols).unionByName(tied.select("row.*"))
