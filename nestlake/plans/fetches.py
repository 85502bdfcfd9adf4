"""Jobs over the fetch log: landing, quarantine, fetch health and raw ingest."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.operators.sequence import with_next_flagged
from nestlake.operators.versions import upsert_latest
from nestlake.schemas import DOC_SCHEMAS, RAW_TABLES
from nestlake.session import fresh_dir
from nestlake.sources.fetch_log import (
    KINDS,
    append_landing,
    assert_no_unresolved,
    classified,
    is_failure,
    landed_rows,
    quarantine_rows,
    read_landing,
    valid_lines,
)
from nestlake.sources.ingest import raw_rows
from nestlake.sources.tables import read_table, write_and_read


def log_lines(spark: SparkSession, root: str) -> DataFrame:
    """The distinct fetch log of a lake folder with each 200 body classified."""
    return classified(read_table(spark, root, "api_responses"))


def land(
    spark: SparkSession, lines: DataFrame, landing_dir: str, kinds=None, landed_before: DataFrame | None = None
) -> DataFrame:
    """Check for unresolved failures, append valid bodies under ``landing_dir`` and return this run's lines.

    Responses whose ``response_id`` is in ``landed_before`` are not landed again.

    Landing keeps every fetch: each run appends into its own ``run=<id>``
    folder (with one folder per kind inside), so later runs never re-read or
    re-ingest what earlier runs landed.
    """
    scope = lines if kinds is None else lines.where(F.col("kind").isin(list(kinds)))
    assert_no_unresolved(scope)
    run_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    run_dir = f"{landing_dir.rstrip('/')}/run={run_id}"
    rows = landed_rows(scope, kinds)
    if landed_before is not None:
        rows = rows.join(landed_before, "response_id", "left_anti")
    append_landing(rows, run_dir)
    return read_landing(spark, run_dir, list(kinds) if kinds is not None else None)


def fetch_landing(spark: SparkSession, root: str, kinds: tuple[str, ...] = KINDS, landing_dir: str | None = None) -> DataFrame:
    """Land every usable document fetch of the log as JSON Lines, one folder per kind.

    404 lines are skipped, invalid 200 bodies are left to the quarantine, and
    the job fails if any resource's latest attempt is a 429 or 5xx.
    """
    landing_dir = landing_dir or fresh_dir(spark, "landing")
    return land(spark, log_lines(spark, root), landing_dir, kinds)


def quarantine_bad_bodies(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Set aside 200 responses whose body cannot become a document, with the reason."""
    out_dir = out_dir or fresh_dir(spark, "quarantine")
    return write_and_read(quarantine_rows(log_lines(spark, root)), out_dir)


def outcomes(lines: DataFrame) -> DataFrame:
    """Per requested resource: attempts, retries, timing and final outcome."""
    agg = lines.groupBy("kind", "resource_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(is_failure("status"), 1)).alias("retries"),
        F.max_by("status", F.struct("fetched_at", "response_id")).alias("final_status"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.sum("elapsed_ms").cast("bigint").alias("total_elapsed_ms"),
    )
    return agg.select(
        "kind", "resource_id", "attempts", "retries", "final_status", "first_fetched_at", "last_fetched_at",
        (F.col("final_status") == 200).alias("ok"), "total_elapsed_ms",
    )


def fetch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Summarise each requested resource's fetch history."""
    return outcomes(log_lines(spark, root))


def missing_resources(lines: DataFrame) -> DataFrame:
    """Resources with lines but no valid body, with their last outcome."""
    valid = valid_lines(lines).select("kind", "resource_id").distinct()
    per = lines.groupBy("kind", "resource_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max_by("status", F.struct("fetched_at", "response_id")).alias("last_status"),
        F.max(F.col("status") == 200).alias("had_200"),
    )
    return per.join(valid, ["kind", "resource_id"], "left_anti")


def missing_resource_ids(spark: SparkSession, root: str) -> DataFrame:
    """List requested resources that never yielded a usable document."""
    return missing_resources(log_lines(spark, root))


def schema_drift(lines: DataFrame) -> DataFrame:
    """Top-level keys of valid bodies that the declared schema of their kind lacks."""
    known = F.create_map(
        *[x for kind, schema in DOC_SCHEMAS.items() for x in (F.lit(kind), F.array(*[F.lit(f.name) for f in schema.fields]))]
    )
    keys = valid_lines(lines).select(
        "kind", "response_id", "fetched_at", F.explode(F.array_distinct(F.json_object_keys("body"))).alias("field")
    )
    unknown = keys.where(~F.coalesce(F.array_contains(known[F.col("kind")], F.col("field")), F.lit(False)))
    return unknown.groupBy("kind", "field").agg(
        F.count(F.lit(1)).alias("n_bodies"), F.min("fetched_at").alias("first_seen")
    )


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Find top-level fields in landed documents that the declared raw schema lacks."""
    return schema_drift(log_lines(spark, root))


def latency_percentiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 latency per kind and status; rank error at most 1/accuracy."""
    timed = lines.where(F.col("elapsed_ms").isNotNull())
    agg = timed.groupBy("kind", "status").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("elapsed_ms", [0.5, 0.9, 0.99], accuracy).alias("p"),
    )
    return agg.select(
        "kind", "status", "n",
        F.col("p")[0].cast("int").alias("p50"),
        F.col("p")[1].cast("int").alias("p90"),
        F.col("p")[2].cast("int").alias("p99"),
    )


def fetch_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate latency percentiles of fetches per kind and status."""
    return latency_percentiles(log_lines(spark, root))


# ---------------------------------------------------------------------------
# raw ingest


def ingest_kind(
    spark: SparkSession,
    root: str,
    kind: str,
    run_ts: dt.datetime | None = None,
    landing_dir: str | None = None,
    raw_dir: str | None = None,
) -> DataFrame:
    """Land the log's valid bodies of one kind, then replace that kind's raw table."""
    landing_dir = landing_dir or fresh_dir(spark, "landing")
    landed = land(spark, log_lines(spark, root), landing_dir, [kind])
    raw_dir = raw_dir or fresh_dir(spark, "raw")
    return write_and_read(raw_rows(landed, kind, run_ts), f"{raw_dir}/{RAW_TABLES[kind]}.parquet")


def ingest_raw_creatures(spark: SparkSession, root: str) -> DataFrame:
    """Load landed creature documents into the raw creature table."""
    return ingest_kind(spark, root, "creature")


def ingest_raw_types(spark: SparkSession, root: str) -> DataFrame:
    """Load landed type documents into the raw type table."""
    return ingest_kind(spark, root, "type")


def ingest_raw_triggers(spark: SparkSession, root: str) -> DataFrame:
    """Load landed evolution-trigger documents into the raw trigger table."""
    return ingest_kind(spark, root, "evolution-trigger")


def ingest_raw_chains(spark: SparkSession, root: str) -> DataFrame:
    """Load landed evolution-chain documents into the raw chain table."""
    return ingest_kind(spark, root, "evolution-chain")


def upsert_creature_raw(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge newly landed creature documents into the raw table, newest version per id.

    Landed documents take their fetch time as load stamp; on equal stamps the
    landed document wins.  The merged table is written once, as a new folder,
    so readers see either the old or the new table; rerunning with the same
    input produces the same rows.
    """
    current = read_table(spark, root, "creature_raw")
    landed = landed_rows(log_lines(spark, root), ["creature"])
    incoming = write_and_read(_incoming_with_tiebreak(landed), fresh_dir(spark, "incoming"))
    merged = upsert_latest(current, incoming.select(*current.columns, "__tiebreak"), tiebreak="__tiebreak")
    out_dir = out_dir or fresh_dir(spark, "upsert")
    return write_and_read(merged, f"{out_dir}/creature_raw.parquet")


def _incoming_with_tiebreak(landed: DataFrame) -> DataFrame:
    docs = landed.select(
        F.from_json("body", DOC_SCHEMAS["creature"]).alias("doc"),
        F.col("fetched_at").alias("dtinsert"),
        F.col("response_id").alias("__tiebreak"),
    )
    return docs.select(
        *[F.col("doc").getField(f.name).alias(f.name) for f in DOC_SCHEMAS["creature"].fields], "dtinsert", "__tiebreak"
    )


def _first_failures(lines: DataFrame, *per: F.Column) -> DataFrame:
    """Each resource's first 429 or 5xx line (per value of ``per``) and its next line with a usable body.

    ``failure`` holds both with their positions in the resource's order by
    ``fetched_at``, then ``response_id``; ``retries`` and ``seconds`` are the
    requests and the time from the one to the other, null without a recovery.  Lines without a ``fetched_at``
    cannot be ordered and are left out.  The lookup runs per resource and
    hour, so a resource polled far more than others is spread over many tasks.
    """
    timed = lines.where(F.col("fetched_at").isNotNull()).select(
        "kind", "resource_id", "response_id", "fetched_at",
        ((F.col("status") == 200) & F.col("problem").isNull()).alias("ok"), is_failure("status").alias("failed"),
    )
    seq = with_next_flagged(
        timed, ["kind", "resource_id"], "fetched_at", "ok",
        tiebreak="response_id", out="recovery", ordinal="ordinal", bucket_seconds=3600,
    )
    first = seq.where("failed").groupBy("kind", "resource_id", *per).agg(
        F.min(F.struct("fetched_at", "response_id", "ordinal", "recovery")).alias("failure")
    )
    elapsed = F.unix_micros("failure.recovery.fetched_at") - F.unix_micros("failure.fetched_at")
    return first.withColumns({
        "retries": F.col("failure.recovery.ordinal") - F.col("failure.ordinal"),
        "seconds": elapsed / F.lit(1_000_000.0),
    })


def retry_recovery(lines: DataFrame) -> DataFrame:
    """Per kind and hour of first failure: failing resources, how many recovered, attempts and delay.

    A resource *fails* at its first 429 or 5xx line and *recovers* at its next
    line with a usable body.  Attempts count the lines from the failure up to
    and including the recovery.
    """
    per_hour = _first_failures(lines).groupBy("kind", F.date_trunc("hour", "failure.fetched_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_failed"),
        F.count("failure.recovery").alias("n_recovered"),
        F.avg(F.col("retries") + 1).alias("avg_attempts_to_recover"),
        F.avg(F.col("seconds") / 60).alias("avg_minutes_to_recover"),
    )
    return per_hour.select(
        "window_start", "kind", "n_failed", "n_recovered", "avg_attempts_to_recover", "avg_minutes_to_recover"
    )


def fetch_retry_recovery(spark: SparkSession, root: str) -> DataFrame:
    """How quickly resources that got a 429 or 5xx were later fetched successfully, per kind and hour."""
    return retry_recovery(log_lines(spark, root))


def retry_episodes(lines: DataFrame) -> DataFrame:
    """Per kind and hour: resources that failed (429 or 5xx), how many a later usable body recovered, and at what cost.

    Unlike :func:`retry_recovery`, which follows each resource from its first
    failure only, every hour in which a resource fails starts one episode, so
    repeated outages of a resource polled all day each count.  The episode is
    recovered by the resource's next line with a usable body after its first
    failure in the hour (by ``fetched_at``, then ``response_id``);
    ``retries`` counts the requests made after the failure up to and
    including that line, and ``seconds`` the time between the two.
    """
    episodes = _first_failures(lines, F.date_trunc("hour", "fetched_at").alias("hour"))
    agg = episodes.groupBy("kind", "hour").agg(
        F.count(F.lit(1)).alias("failed_resources"),
        F.count("failure.recovery").alias("recovered"),
        F.avg("retries").alias("avg_retries"),
        F.max("retries").alias("max_retries"),
        F.avg("seconds").alias("avg_seconds"),
        F.max("seconds").alias("max_seconds"),
    )
    return agg.select(
        "kind", "hour", "failed_resources", "recovered",
        (F.col("failed_resources") - F.col("recovered")).alias("unrecovered"),
        "avg_retries", "max_retries", "avg_seconds", "max_seconds",
    )


def fetch_retry_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Report per kind and hour how many failing resources were later recovered, after how many retries and how long."""
    return retry_episodes(log_lines(spark, root))
