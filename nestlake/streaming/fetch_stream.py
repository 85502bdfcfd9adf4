"""Streaming jobs over the fetch log.

The log arrives as Parquet files in a source folder, in landing order.  Each
job is a Structured Streaming query with its own checkpoint folder, so it can
be stopped and restarted without loss or duplicates.

Lateness: a line landed more than ``lateness`` after it was fetched is
*late*.  On-time lines can never fall behind an event-time watermark of the
same delay (arrival is in landing order), so windowed counts run in append
mode and each window is emitted once, when no on-time line can still reach
it.  Late lines go to a side table.  When a finite log is closed, windows
still open are finalised by a batch pass over the log's tail (the last
``lateness`` plus one window), which is bounded by time, not by table size.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from nestlake.sources.fetch_log import (
    JSON_TIMESTAMP_FORMAT,
    LOG_SCHEMA,
    LANDED_SCHEMA,
    body_problem_col,
    is_failure,
)
from nestlake.session import fresh_dir, shared_dir
from nestlake.sources.tables import commit_parts, read_parts, table_parts, write_and_read, write_part

WINDOW = "1 hour"
LATENESS = "2 hours"


def log_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The fetch log folder as a stream, with its declared schema."""
    reader = spark.readStream.schema(LOG_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source_dir)


def _is_late(lateness: str) -> F.Column:
    return F.col("landed_at") > F.col("fetched_at") + F.expr(f"INTERVAL {lateness}")


def on_time_lines(lines: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """On-time lines, each response once (event-time watermark on ``fetched_at``)."""
    return (
        lines.where(~_is_late(lateness))
        .withWatermark("fetched_at", lateness)
        .dropDuplicatesWithinWatermark(["response_id"])
    )


def late_lines(lines: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Late lines, each response once (watermark on ``landed_at``, the arrival order)."""
    return lines.where(_is_late(lateness)).withWatermark("landed_at", lateness).dropDuplicatesWithinWatermark(
        ["response_id"]
    )


# ---------------------------------------------------------------------------
# windowed aggregations


def status_counts(lines: DataFrame) -> DataFrame:
    g = lines.groupBy(F.window("fetched_at", WINDOW).alias("w"), "kind", "status").agg(
        F.count(F.lit(1)).alias("n"), F.avg("elapsed_ms").alias("avg_elapsed_ms")
    )
    return g.select(F.col("w.start").alias("window_start"), "kind", "status", "n", "avg_elapsed_ms")


def error_alerts(lines: DataFrame, threshold: float = 0.2, min_lines: int = 5) -> DataFrame:
    g = lines.groupBy(F.window("fetched_at", WINDOW).alias("w"), "kind").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count(F.when(is_failure("status"), 1)).alias("n_errors")
    )
    g = g.select(
        F.col("w.start").alias("window_start"), "kind", "n_lines", "n_errors",
        (F.col("n_errors") / F.col("n_lines")).alias("error_share"),
    )
    return g.where((F.col("n_lines") >= min_lines) & (F.col("error_share") > threshold))


def hot_resources(lines: DataFrame, min_fetches: int = 3) -> DataFrame:
    g = lines.groupBy(F.window("fetched_at", WINDOW).alias("w"), "kind", "resource_id").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("status") == 200, 1)).alias("n_ok")
    )
    return g.select(F.col("w.start").alias("window_start"), "kind", "resource_id", "n", "n_ok").where(
        F.col("n") >= min_fetches
    )


WINDOWED = {
    "status": (status_counts, ["window_start", "kind", "status"]),
    "alerts": (error_alerts, ["window_start", "kind"]),
    "hot": (hot_resources, ["window_start", "kind", "resource_id"]),
}


@dataclass
class WindowedRun:
    """Folders of one windowed streaming job."""

    source_dir: str
    out_dir: str
    checkpoint_dir: str

    @property
    def emitted(self) -> str:
        return f"{self.out_dir}/emitted"

    @property
    def closed(self) -> str:
        return f"{self.out_dir}/closed_at_end"

    @property
    def late(self) -> str:
        return f"{self.out_dir}/late_lines"


def run_windowed(
    spark: SparkSession,
    what: str,
    run: WindowedRun,
    max_files_per_trigger: int | None = None,
    with_late_table: bool = True,
) -> dt.datetime | None:
    """Process everything available in the source folder, then stop (restartable).

    Returns the event time up to which all windows have been emitted, or None
    where the run had nothing to process.
    """
    agg, _ = WINDOWED[what]
    stream = log_stream(spark, run.source_dir, max_files_per_trigger)
    q = (
        agg(on_time_lines(stream)).writeStream.outputMode("append").format("parquet")
        .option("checkpointLocation", f"{run.checkpoint_dir}/{what}")
        .trigger(availableNow=True).start(run.emitted)
    )
    queries = [q]
    if with_late_table:
        late_q = (
            late_lines(log_stream(spark, run.source_dir, max_files_per_trigger)).writeStream.outputMode("append")
            .format("parquet").option("checkpointLocation", f"{run.checkpoint_dir}/late")
            .trigger(availableNow=True).start(run.late)
        )
        queries.append(late_q)
    for query in queries:
        query.awaitTermination()
        if query.exception():
            raise query.exception()
    progress = q.lastProgress
    reached = progress and progress["eventTime"].get("watermark")
    return dt.datetime.fromisoformat(reached) if reached else None


def close_windows(
    spark: SparkSession, what: str, run: WindowedRun, watermark: dt.datetime | None = None, lateness: str = LATENESS
) -> DataFrame:
    """Finalise windows still open when the log is closed; returns all windows of the run.

    Only lines of windows that end after ``watermark`` (what the last
    :func:`run_windowed` returned) are read in batch, or the whole log where it
    is None; windows already emitted by the stream are left as they are.
    """
    agg, keys = WINDOWED[what]
    empty = agg(spark.createDataFrame([], LOG_SCHEMA))
    emitted = _read_or_empty(spark, run.emitted, empty.schema)
    log = spark.read.schema(LOG_SCHEMA).parquet(run.source_dir)
    tail = log if watermark is None else log.where(F.col("fetched_at") >= F.date_trunc("hour", F.lit(watermark)))
    lines = tail.where(~_is_late(lateness)).dropDuplicates(["response_id"])
    pending = agg(lines).join(emitted.select(*keys), keys, "left_anti")
    pending.write.mode("overwrite").parquet(run.closed)
    return emitted.unionByName(spark.read.schema(empty.schema).parquet(run.closed))


def _read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:  # the stream has not written its output folder yet
        return spark.createDataFrame([], schema)


# ---------------------------------------------------------------------------
# latest creature state

BODY_FIELDS = StructType(
    [
        StructField("name", StringType()),
        StructField("base_experience", LongType()),
        StructField("moves", ArrayType(StringType())),
    ]
)

#: Columns of the table of newest creature lines.
STATE_SCHEMA = "id long, response_id long, fetched_at timestamp, name string, base_experience long, n_moves int"


def newest_creature_lines(lines: DataFrame) -> DataFrame:
    """Per creature id, the valid line with the greatest (fetched_at, response_id) seen so far."""
    valid = lines.where((F.col("kind") == "creature") & (F.col("status") == 200)).where(
        body_problem_col("body", "resource_id").isNull()
    )
    doc = F.from_json("body", BODY_FIELDS)
    rows = valid.select(
        F.col("resource_id").alias("id"), "response_id", "fetched_at",
        doc.getField("name").alias("name"), doc.getField("base_experience").alias("base_experience"),
        F.size(doc.getField("moves")).cast("int").alias("__n"), doc.getField("moves").isNull().alias("__no_moves"),
    ).select(
        "id", "response_id", "fetched_at", "name", "base_experience",
        F.when(F.col("__no_moves"), F.lit(None).cast("int")).otherwise(F.col("__n")).alias("n_moves"),
    )
    order = F.struct("fetched_at", "response_id")
    newest = rows.groupBy("id").agg(
        F.max_by(F.struct("response_id", "fetched_at", "name", "base_experience", "n_moves"), order).alias("s")
    )
    return newest.select("id", "s.*")


def upsert_by_id(batch: DataFrame, table_dir: str, buckets: int = 16) -> None:
    """Merge rows into a table bucketed by id, writing only the touched buckets anew.

    For each id the row with the greatest ``(fetched_at, response_id)`` wins, so
    replaying a batch leaves the table unchanged.  The new buckets replace the
    old ones by one commit; a stop before it leaves the table as it was.
    """
    spark = batch.sparkSession
    bucket = F.pmod(F.col("id"), F.lit(buckets)).cast("int").alias("bucket")
    # Written first, since the stream would compute the batch again for every use.
    incoming = write_and_read(batch.select("*", bucket), fresh_dir(spark, "state-batch"))
    touched = [str(r["bucket"]) for r in incoming.select("bucket").distinct().collect()]
    if not touched:
        return
    before = table_parts(spark, table_dir)
    old = [part for name in touched for part in before.get(name, [])]
    both = incoming.unionByName(read_parts(spark, table_dir, old).select("*", bucket)) if old else incoming
    order = F.struct("fetched_at", "response_id")
    merged = both.groupBy("bucket", "id").agg(F.max_by(F.struct(*[c for c in batch.columns if c != "id"]), order).alias("s"))
    merged = merged.select("bucket", "id", "s.*").repartition("bucket")
    part = write_part(merged, table_dir, "state", partition_by="bucket")
    commit_parts(spark, table_dir, {name: [f"{part}/bucket={name}"] for name in touched})


def run_latest_state(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None,
    buckets: int = 16,
) -> DataFrame:
    """Keep ``table_dir`` holding each creature's newest valid document line; returns the table.

    The table is split into ``buckets`` by id, and a batch rewrites those that
    it touches; choose more for a larger table, and keep the number.
    """
    stream = log_stream(spark, source_dir, max_files_per_trigger)
    lines = stream.withWatermark("landed_at", LATENESS).dropDuplicatesWithinWatermark(["response_id"])
    q = (
        newest_creature_lines(lines).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda df, epoch: upsert_by_id(df, table_dir, buckets))
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    parts = [part for bucket in table_parts(spark, table_dir).values() for part in bucket]
    return read_parts(spark, table_dir, parts) if parts else spark.createDataFrame([], STATE_SCHEMA)


# ---------------------------------------------------------------------------
# restartable landing


def land_batch(batch: DataFrame, epoch: int, landing_dir: str, quarantine_dir: str) -> None:
    """Land one micro-batch: valid bodies per kind, invalid 200 bodies to quarantine.

    Each epoch writes its own folder in overwrite mode, so a batch replayed
    after a restart replaces its earlier attempt instead of adding to it.
    """
    checked = batch.where(F.col("status") == 200).withColumn("problem", body_problem_col("body", "resource_id"))
    checked = checked.select("response_id", "kind", "resource_id", "fetched_at", "body", "problem").checkpoint(eager=True)
    (
        checked.where(F.col("problem").isNull()).drop("problem").write.mode("overwrite").partitionBy("kind")
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(f"{landing_dir}/batch={epoch}")
    )
    checked.where(F.col("problem").isNotNull()).select(
        "response_id", "kind", "resource_id", F.col("problem").alias("reason"), "body"
    ).write.mode("overwrite").parquet(f"{quarantine_dir}/batch={epoch}")


def run_landing(
    spark: SparkSession,
    source_dir: str,
    landing_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Land everything available in the source folder, then stop; safe to rerun at any time."""
    shared_dir(spark)
    stream = log_stream(spark, source_dir, max_files_per_trigger)
    lines = stream.withWatermark("landed_at", LATENESS).dropDuplicatesWithinWatermark(["response_id"])
    q = (
        lines.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda df, epoch: land_batch(df, epoch, landing_dir, quarantine_dir))
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def read_landed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """All lines landed so far by :func:`run_landing`."""
    df = spark.read.schema(LANDED_SCHEMA).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(landing_dir)
    return df.select([f.name for f in LANDED_SCHEMA.fields])


def read_quarantined(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    return spark.read.parquet(quarantine_dir).select("response_id", "kind", "resource_id", "reason", "body")
