"""The fetch log: one line per HTTP response of the REST API.

Lines may be delivered twice (same ``response_id``), late, or out of order.
A *valid body* is a 200 line whose body is one JSON object (RFC 8259) with a
top-level integer ``id`` equal to the requested ``resource_id``; only valid
bodies become raw documents.  Other 200 lines are quarantined with a reason.

Checking a body against the JSON grammar is the one place that needs Python:
Spark's JSON reader is deliberately lenient (single quotes, trailing text), so
a strict parser runs in a row-wise UDF.  Rows reach it in small batches, so a
worker's memory does not grow with long bodies.  Everything else here is
built-in DataFrame operations.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from nestlake.session import ship_with_tasks

LOG_SCHEMA = StructType(
    [
        StructField("response_id", LongType()),
        StructField("kind", StringType()),
        StructField("resource_id", LongType()),
        StructField("url", StringType()),
        StructField("status", IntegerType()),
        StructField("fetched_at", TimestampType()),
        StructField("landed_at", TimestampType()),
        StructField("elapsed_ms", IntegerType()),
        StructField("body", StringType()),
    ]
)

# Columns of a landed document line.
LANDED_SCHEMA = StructType(
    [
        StructField("response_id", LongType()),
        StructField("kind", StringType()),
        StructField("resource_id", LongType()),
        StructField("fetched_at", TimestampType()),
        StructField("body", StringType()),
    ]
)

KINDS = ("creature", "type", "evolution-trigger", "evolution-chain")

# Quarantine reasons, in the order they are checked.
REASONS = ("empty", "not_json", "no_id", "bad_id", "id_mismatch")


def _reject_constant(name: str):
    raise ValueError(f"not a JSON value: {name}")


def body_problem(body: str | None, resource_id: int | None) -> str | None:
    """The first reason a 200 body cannot become a document, or None when it can."""
    if body is None or body.strip() == "":
        return "empty"
    try:
        doc = json.loads(body, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return "not_json"
    if not isinstance(doc, dict):
        return "not_json"
    if "id" not in doc:
        return "no_id"
    value = doc["id"]
    if isinstance(value, bool) or not isinstance(value, int):
        return "bad_id"
    if resource_id is None or value != resource_id:
        return "id_mismatch"
    return None


_body_problem_udf = F.udf(body_problem, StringType(), useArrow=False)


def body_problem_col(body: Column | str = "body", resource_id: Column | str = "resource_id") -> Column:
    """Column expression: the quarantine reason of a 200 body (null when valid)."""
    body = F.col(body) if isinstance(body, str) else body
    resource_id = F.col(resource_id) if isinstance(resource_id, str) else resource_id
    return _body_problem_udf(body, resource_id)


def is_failure(status: Column | str = "status") -> Column:
    """A failed attempt that will be retried: 429 or any 5xx."""
    status = F.col(status) if isinstance(status, str) else status
    return (status == 429) | status.between(500, 599)


def distinct_log(log: DataFrame) -> DataFrame:
    """One line per ``response_id`` (repeated deliveries are identical copies)."""
    return log.dropDuplicates(["response_id"])


def classified(log: DataFrame) -> DataFrame:
    """The distinct log with ``problem``: the body's quarantine reason for 200 lines."""
    lines = distinct_log(log)
    return lines.withColumn(
        "problem", F.when(F.col("status") == 200, body_problem_col("body", "resource_id"))
    )


def valid_lines(lines: DataFrame) -> DataFrame:
    """Lines (from :func:`classified`) whose body can become a document."""
    return lines.where((F.col("status") == 200) & F.col("problem").isNull())


def final_attempts(lines: DataFrame) -> DataFrame:
    """Per requested resource, its latest line by ``fetched_at`` (ties: larger ``response_id``).

    ``max_by`` is a combinable aggregate, so a resource polled very often is
    reduced on the map side rather than gathered into one task.
    """
    order = F.struct("fetched_at", "response_id")
    return lines.groupBy("kind", "resource_id").agg(
        F.max_by(F.struct("status", "url", "response_id"), order).alias("last")
    ).select("kind", "resource_id", "last.status", "last.url", F.col("last.response_id").alias("response_id"))


class UnresolvedFetchError(RuntimeError):
    """A resource's last attempt failed (429 or 5xx); the log must be refetched first."""


def assert_no_unresolved(lines: DataFrame, sample: int = 5) -> None:
    """Fail when any resource's latest line is a retryable failure.

    Only a bounded sample of offending lines reaches the Spark driver.
    """
    bad = final_attempts(lines).where(is_failure("status")).select("status", "url").limit(sample).collect()
    if bad:
        details = ", ".join(f"{r['status']} {r['url']}" for r in bad)
        raise UnresolvedFetchError(f"unresolved fetch failures (last attempt): {details}")


def landed_rows(lines: DataFrame, kinds: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """Valid lines as landing rows, optionally only some kinds."""
    rows = valid_lines(lines)
    if kinds is not None:
        rows = rows.where(F.col("kind").isin(list(kinds)))
    return rows.select([f.name for f in LANDED_SCHEMA.fields])


def quarantine_rows(lines: DataFrame) -> DataFrame:
    """200 lines whose body cannot become a document, with the first failing reason."""
    return lines.where((F.col("status") == 200) & F.col("problem").isNotNull()).select(
        "response_id", "kind", "resource_id", F.col("problem").alias("reason"), "body"
    )


# JSON Lines written by the lake keep timestamps to the microsecond.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def append_landing(rows: DataFrame, landing_dir: str) -> None:
    """Append landed lines as JSON Lines, one folder per kind (``kind=<kind>``).

    Each line is a small envelope holding the body text unchanged, so a body
    that spans several lines still lands as one JSON line.
    """
    rows.write.mode("append").partitionBy("kind").option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(landing_dir)


def read_landing(spark, landing_dir: str, kinds: list[str] | None = None) -> DataFrame:
    """Scan landed lines with their declared schema (no inference pass)."""
    df = (
        spark.read.schema(LANDED_SCHEMA)
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST")
        .json(landing_dir)
    )
    if kinds is not None:
        df = df.where(F.col("kind").isin(kinds))
    return df.select([f.name for f in LANDED_SCHEMA.fields])


ship_with_tasks(__name__)
