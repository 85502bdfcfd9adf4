"""Reading and writing lake tables as Parquet.

A lake folder holds one Parquet dataset per table, named ``<table>.parquet``.
Writes replace the whole table; the number of output files can be bounded.

Tables that are written again and again are kept in *versions* instead: new
parts are written beside the old ones, and a commit, one small file, then names
the parts of every table in the folder.  A job that stops at any moment leaves
the last commit valid, so readers see either all of its changes or none.  Old
parts and commits stay, for readers that still use them.  One job at a time may commit
to a folder.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "number long, tables map<string, array<string>>"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table of a lake folder, plain or in versions; filters and projections are pushed into the scan."""
    plain = read_if_written(spark, table_path(root, name))
    if plain is not None:
        return plain
    found = read_version(spark, root, name)
    if found is None:
        raise FileNotFoundError(f"{root} has no table {name}")
    return found


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where no finished write has left one."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def in_files(df: DataFrame, max_files: int, keep_order: bool = False) -> DataFrame:
    """The rows in ``max_files`` partitions, so that a write leaves at most as many files.

    Rows are dealt out by their hash rather than with ``coalesce``, so that the
    work before (usually a deduplicating aggregate) keeps its full parallelism.
    They are sorted first: neighbours that differ in little compress well, and
    each of the few writing tasks has to read that much less.  ``keep_order``
    leaves out the sort, for rows read from files that were written in order.
    """
    if max_files < 1:
        raise ValueError("max_files must be at least 1")
    if not keep_order:
        df = df.sortWithinPartitions(*reversed(df.columns))
    return df.repartition(max_files, *df.columns)


def write_table(df: DataFrame, path: str, max_files: int | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet, replacing what is at ``path``.

    ``max_files`` bounds the number of data files (see :func:`in_files`).
    Without it, adaptive execution sizes the output partitions.
    """
    if max_files is not None:
        df = in_files(df, max_files)
    df.write.mode(mode).parquet(path)


def write_and_read(df: DataFrame, path: str, max_files: int | None = None) -> DataFrame:
    """Write a table, then return a scan of what was written.

    The returned frame no longer carries the lineage that produced it, so a
    lost executor recomputes from the written files, not from the sources.
    """
    write_table(df, path, max_files=max_files)
    return df.sparkSession.read.parquet(path)


def _last_commit(spark: SparkSession, folder: str) -> tuple[int, dict[str, list[str]]]:
    """The number of a folder's last commit, and the parts of each table as it names them."""
    try:
        last = spark.read.schema(COMMIT_SCHEMA).json(f"{folder.rstrip('/')}/commits").orderBy(F.desc("number")).first()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    return (last.number, last.tables) if last else (0, {})


def table_parts(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The parts of each table in a folder of versions, by its last commit; empty where there is none."""
    return _last_commit(spark, folder)[1]


def read_parts(spark: SparkSession, folder: str, parts: list[str]) -> DataFrame:
    """All rows of some parts of a table."""
    return spark.read.parquet(*(f"{folder.rstrip('/')}/{part}" for part in parts))


def read_version(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """The table as the folder's last commit has it, or None."""
    parts = table_parts(spark, folder).get(name)
    return read_parts(spark, folder, parts) if parts else None


def write_part(
    df: DataFrame, folder: str, name: str, max_files: int | None = None, partition_by: str | None = None, keep_order: bool = False
) -> str:
    """Write rows beside a folder's tables and return the new part's name; no reader sees it before a commit.

    ``max_files`` and ``keep_order`` are those of :func:`in_files`.
    """
    part = f"parts/{name}-{uuid.uuid4().hex}"
    if max_files is not None:
        df = in_files(df, max_files, keep_order)
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(f"{folder.rstrip('/')}/{part}")
    return part


def commit_parts(spark: SparkSession, folder: str, tables: dict[str, list[str]]) -> None:
    """From now on the given tables consist of the given parts; the folder's other tables stay as they are."""
    number, before = _last_commit(spark, folder)
    row = spark.createDataFrame([(number + 1, {**before, **tables})], COMMIT_SCHEMA)
    row.coalesce(1).write.mode("append").json(f"{folder.rstrip('/')}/commits")
