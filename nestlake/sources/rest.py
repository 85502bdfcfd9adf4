"""Distributed fetching from a REST API into fetch-log lines.

Requested ids are spread over Spark partitions; each partition calls the API
for its ids (at most one call in flight per partition, so the partition count
bounds the load on the API) and yields one log line per attempt, in the
schema of the fetch log.  429 and 5xx answers are retried a bounded number of
times with exponential back-off; every attempt is logged, so a resource whose
last attempt still failed is visible to the landing job, which refuses to
land over it.  404 answers are logged and not retried.

The transport is injectable: a function ``(url, timeout) -> (status, body)``,
which may add the URL that answered.  The default uses the standard library's
HTTP client.  With ``connect`` every request gets a transport of its own, made
from its row; :func:`replay` makes one that gives recorded answers.

Fetching has side effects, so a retried task would call the API again: land
the resulting log (write it) once, then work from the written lines.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from nestlake.session import ship_with_tasks
from nestlake.sources.fetch_log import LOG_SCHEMA

Transport = Callable[[str, float], tuple]

#: The columns of the fetch log, with the number of the attempt after the resource.
FETCHED_SCHEMA = StructType([*LOG_SCHEMA.fields[:3], StructField("attempt", IntegerType()), *LOG_SCHEMA.fields[3:]])

#: Fetch-log lines that a task holds before it passes them on.
LINES_PER_BATCH = 200


class NoAnswerLeft(Exception):
    """A recording has no further answer for a resource."""


def replay(request: dict) -> Transport:
    """A transport that gives the answers ``(url, status, body)`` in a request's ``answers``, one after another."""
    answers = iter(request["answers"] if request["answers"] is not None else ())

    def transport(url: str, timeout: float) -> tuple:
        for answer in answers:
            return answer["status"], answer["body"], answer["url"]
        raise NoAnswerLeft

    return transport


def is_failure(status: int) -> bool:
    """Whether a request is worth another try: too many requests, or any server error."""
    return status == 429 or status >= 500


def http_transport(url: str, timeout: float) -> tuple[int, str | None]:
    """GET ``url``; returns the status and the body text (None when empty)."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8") or None
    except urllib.error.HTTPError as err:
        body = err.read().decode("utf-8", errors="replace") if err.fp else None
        return err.code, body or None


def _response_id(kind: str, resource_id: int, attempt: int, at: dt.datetime) -> int:
    """A 63-bit id for one attempt, stable for the same request, attempt and time."""
    key = f"{kind}/{resource_id}/{attempt}/{at.isoformat()}".encode()
    return int.from_bytes(hashlib.blake2b(key, digest_size=8).digest(), "big") & ((1 << 63) - 1)


def _fetcher(url_template: str, connect: Callable[[dict], Transport], timeout: float, max_attempts: int, backoff: float):
    columns = [f.name for f in FETCHED_SCHEMA.fields]

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lines = []
            for request in batch.to_dict("records"):
                kind, rid, last = request["kind"], int(request["resource_id"]), None
                asked, transport = url_template.format(kind=kind, id=rid), connect(request)
                for attempt in range(max_attempts):
                    start, url = time.monotonic(), asked
                    try:
                        status, body, *answered = transport(asked, timeout)
                        url = answered[0] if answered else asked
                    except NoAnswerLeft:
                        break
                    except (OSError, http.client.HTTPException, UnicodeDecodeError) as exc:
                        status, body = 503, f"transport error: {exc}"
                    elapsed = int((time.monotonic() - start) * 1000)
                    now = dt.datetime.now(dt.timezone.utc)
                    if last is not None:  # attempts keep their order even within the clock's resolution
                        now = max(now, last + dt.timedelta(microseconds=1))
                    last = now
                    lines.append(
                        {
                            "response_id": _response_id(kind, rid, attempt, now),
                            "kind": kind,
                            "resource_id": rid,
                            "attempt": attempt + 1,
                            "url": url,
                            "status": int(status),
                            "fetched_at": now,
                            "landed_at": now,
                            "elapsed_ms": elapsed,
                            "body": body if status != 404 else None,
                        }
                    )
                    if not is_failure(status):
                        break
                    if attempt + 1 < max_attempts:
                        time.sleep(backoff * (2**attempt))
                if len(lines) >= LINES_PER_BATCH:
                    yield pd.DataFrame(lines, columns=columns)
                    lines = []
            yield pd.DataFrame(lines, columns=columns)

    return fetch


def fetch_resources(
    requests: DataFrame,
    url_template: str,
    transport: Transport = http_transport,
    timeout: float = 10.0,
    max_attempts: int = 3,
    backoff: float = 0.5,
    partitions: int | None = None,
    connect: Callable[[dict], Transport] | None = None,
) -> DataFrame:
    """Fetch every ``(kind, resource_id)`` of ``requests``; one fetch-log line per attempt.

    ``url_template`` is formatted with ``kind`` and ``id``.  ``partitions``
    sets how many partitions (and so concurrent callers) fetch.  ``connect``
    makes a transport for each request from all columns of its row.
    """
    reqs = requests.withColumn("resource_id", F.col("resource_id").cast("bigint"))
    if partitions:
        reqs = reqs.repartition(partitions)
    connect = connect or (lambda request: transport)
    return reqs.mapInPandas(_fetcher(url_template, connect, timeout, max_attempts, backoff), FETCHED_SCHEMA)


def id_range_requests(spark, kind: str, start: int, end: int, partitions: int | None = None) -> DataFrame:
    """Requests for the half-open id range ``[start, end)`` of one resource kind."""
    ids = spark.range(start, end, 1, partitions) if partitions else spark.range(start, end)
    return ids.select(F.lit(kind).alias("kind"), F.col("id").alias("resource_id"))


ship_with_tasks(__name__)
