"""Lake maintenance: the full refresh, compaction and thinning of raw history.

``refresh_lake`` is the entry point a scheduler runs, again and again: land
what is new in the fetch log, append the documents to the four raw tables
under one run stamp, and rebuild every staging table from the result.  Tables
are replaced by commits (see :mod:`nestlake.sources.tables`), so a job that
stops at any moment leaves whole tables.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.operators.versions import content_runs
from nestlake.plans.fetches import land, log_lines
from nestlake.plans.staging import STAGING_SPECS, staging_frame
from nestlake.schemas import RAW_TABLES
from nestlake.session import fresh_dir
from nestlake.sources.ingest import raw_rows
from nestlake.sources.tables import commit_parts, read_table, read_version, table_parts, write_and_read, write_part

#: The table of responses whose documents the raw tables hold, kept beside them.
LANDED = "landed_responses"


def compact_table(spark: SparkSession, folder: str, name: str, max_files: int) -> DataFrame:
    """Rewrite a table kept in versions into at most ``max_files`` files, rows unchanged.

    The files are written beside the old ones and take their place by one
    commit, so a stop at any moment leaves a whole table.  Rows keep the order
    of the old files: a sort would hold whole files in memory.
    """
    part = write_part(read_table(spark, folder, name), folder, name, max_files=max_files, keep_order=True)
    commit_parts(spark, folder, {name: [part]})
    return read_table(spark, folder, name)


def compact_staging_table(spark: SparkSession, root: str, max_files: int = 10, out_dir: str | None = None) -> DataFrame:
    """Build the moves staging table with adaptive file sizing, then compact it to at most ``max_files`` files."""
    folder = out_dir or fresh_dir(spark, "compact")
    rows = staging_frame(read_table(spark, root, "creature_raw"), "stg_moves", to_write=True)
    part = write_part(rows, folder, "stg_moves")
    commit_parts(spark, folder, {"stg_moves": [part]})
    return compact_table(spark, folder, "stg_moves", max_files)


def rows_of_loads(raw: DataFrame, loads: DataFrame) -> DataFrame:
    """The distinct rows of some loads, given by ``(id, dtinsert)``.

    Whole documents are shuffled once and looked up among the loads; merging
    the two would sort the documents, which spills them to disk.
    """
    return raw.join(loads.hint("shuffle_hash"), ["id", "dtinsert"], "left_semi").distinct()


def prune_raw_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Drop repeated rows and loads that changed nothing from the four raw tables.

    A load of a document is dropped if its rows, apart from the stamp, are those
    of the load before it.  What is valid at any instant stays the same, and
    pruning the result again drops nothing.  The pruned tables are written to
    ``out_dir`` and take effect together; where ``root`` keeps its tables in
    versions, it may be ``root`` itself.

    Returns, for every load kept, how many rows were kept and how many dropped:
    repeats, and all rows of the dropped loads that follow it.
    """
    out_dir = out_dir or fresh_dir(spark, "pruned")
    parts, reports = {}, []
    for table in RAW_TABLES.values():
        raw = read_table(spark, root, table)
        runs = write_and_read(content_runs(raw), fresh_dir(spark, "runs"))
        kept = runs.where(F.col("dtinsert") == F.col("valid_from")).select("id", "dtinsert")
        parts[table] = [write_part(rows_of_loads(raw, kept), out_dir, table)]
        n_kept = F.max("n_contents")
        reports.append(
            runs.groupBy("id", "valid_from").agg(n_kept.alias("n_kept"), (F.sum("n_rows") - n_kept).alias("n_dropped"))
            .select(F.lit(table).alias("table_name"), "id", F.col("valid_from").alias("dtinsert"), "n_kept", "n_dropped")
        )
    commit_parts(spark, out_dir, parts)
    return reduce(DataFrame.unionByName, reports)


def refresh_lake(
    spark: SparkSession,
    root: str,
    lake_dir: str | None = None,
    run_ts: dt.datetime | None = None,
    concurrent_writes: int = 4,
) -> DataFrame:
    """Land new responses, add them to the raw tables, rebuild all staging tables.

    ``root`` holds the fetch log and the raw tables that the lake starts from;
    the lake itself lives under ``lake_dir`` (``landing/``, ``raw/``,
    ``staging/``), which later refreshes are given again.  The first refresh
    copies the raw tables there; each later one adds only documents of
    responses that no earlier refresh has landed.  All new rows carry
    ``run_ts``, by default the present.

    New documents of all kinds, and the note that their responses have landed,
    take effect by one commit; so do all staging tables.  A refresh that is
    stopped before leaves the tables as they were, and the next one
    adds what it would have added.

    Returns one row per table: its rows after the run and, for raw tables, how
    many this run added.  Tables of one layer do not depend on each other, so
    up to ``concurrent_writes`` of them are written at the same time.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    lake_dir = lake_dir or fresh_dir(spark, "lake")
    raw_dir, staging_dir = f"{lake_dir}/raw", f"{lake_dir}/staging"
    before = table_parts(spark, raw_dir)
    landed_before = read_version(spark, raw_dir, LANDED)
    landed = land(spark, log_lines(spark, root), f"{lake_dir}/landing", landed_before=landed_before)
    added = {row.kind: row["count"] for row in landed.groupBy("kind").count().collect()}  # a row for each kind

    def add_raw(kind: str, table: str) -> list[str]:
        columns = read_table(spark, root, table).columns
        parts = before.get(table) or [write_part(read_table(spark, root, table), raw_dir, table)]
        if added.get(kind):
            parts = [*parts, write_part(raw_rows(landed, kind, run_ts).select(*columns), raw_dir, table)]
        return parts

    def write_staging(name: str) -> list[str]:
        raw = read_table(spark, raw_dir, STAGING_SPECS[name].source)
        return [write_part(staging_frame(raw, name, run_ts, to_write=True), staging_dir, name)]

    def row_count(folder: str, table: str, n_added: int | None) -> DataFrame:
        n_rows = read_table(spark, folder, table).agg(F.count(F.lit(1)).alias("n_rows"))
        return n_rows.select(F.lit(table).alias("table_name"), "n_rows", F.lit(n_added).cast("bigint").alias("n_added"))

    with ThreadPoolExecutor(max_workers=max(1, concurrent_writes)) as pool:
        raw_parts = dict(zip(RAW_TABLES.values(), pool.map(lambda kv: add_raw(*kv), RAW_TABLES.items())))
        if added or LANDED not in before:
            raw_parts[LANDED] = [*before.get(LANDED, []), write_part(landed.select("response_id"), raw_dir, LANDED)]
        commit_parts(spark, raw_dir, raw_parts)
        commit_parts(spark, staging_dir, dict(zip(STAGING_SPECS, pool.map(write_staging, STAGING_SPECS))))
    counts = [row_count(raw_dir, table, added.get(kind, 0)) for kind, table in RAW_TABLES.items()]
    counts += [row_count(staging_dir, name, None) for name in STAGING_SPECS]
    return reduce(DataFrame.unionByName, counts)


def lake_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Entry point: land the fetch log, load the four raw tables, rebuild all staging tables."""
    return refresh_lake(spark, root)
