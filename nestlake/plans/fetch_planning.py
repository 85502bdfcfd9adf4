"""What to fetch next, fetching it, and how late its lines arrive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.operators.grouping import top_k_per_group
from nestlake.operators.ranges import consecutive_runs, exact_quantile
from nestlake.plans.fetches import log_lines
from nestlake.plans.quality import referential_integrity_report
from nestlake.session import fresh_dir
from nestlake.sources.fetch_log import distinct_log, is_failure
from nestlake.sources.rest import fetch_resources, id_range_requests, replay
from nestlake.sources.tables import read_table, write_and_read

#: The kind of document that each check of references looks for.
MISSING_KINDS = {
    "chain_species": "creature", "variant_species": "creature", "creature_type": "type", "detail_trigger": "evolution-trigger",
}
#: Seconds after which the streams drop a line.
LATE_AFTER = 2 * 3600
URL_TEMPLATE = "https://api.example.invalid/v2/{kind}/{id}/"


def fetch_plan(spark: SparkSession, root: str) -> DataFrame:
    """Id ranges of the documents that the lake still needs.

    A resource is needed if its latest answer is neither a usable document nor
    a 404, or if other documents refer to it and it was never requested.
    """
    lines = log_lines(spark, root)
    usable = (F.col("status") == 200) & F.col("problem").isNull()
    latest = lines.groupBy("kind", "resource_id").agg(
        F.max_by((F.col("status") != 404) & ~usable, F.struct("fetched_at", "response_id")).alias("failed")
    )
    kind_of = F.create_map(*(F.lit(x) for pair in MISSING_KINDS.items() for x in pair))
    dangling = referential_integrity_report(spark, root).select(kind_of[F.col("check")].alias("kind"), F.col("ref_id").alias("resource_id"))
    requested = read_table(spark, root, "api_responses").select("kind", "resource_id").distinct()
    needed = latest.where("failed").drop("failed").unionByName(dangling.join(requested, ["kind", "resource_id"], "left_anti"))
    return consecutive_runs(needed, ["kind"], "resource_id").select("kind", F.col("first").alias("first_id"), F.col("last").alias("last_id"))


def landing_delays(log: DataFrame, late_after: int = LATE_AFTER) -> DataFrame:
    """Per kind and UTC day of fetching, how long lines took to reach the lake."""
    delay = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int"))
    lines = distinct_log(log.select("response_id", "kind", "fetched_at", "landed_at"))
    lines = lines.select("kind", day.alias("fetch_date"), delay.alias("delay"))
    groups = lines.groupBy("kind", "fetch_date").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("delay") > late_after * 1_000_000, 1)).alias("n_late"),
        F.max("delay").alias("longest"),
    )
    groups = groups.join(exact_quantile(lines, ["kind", "fetch_date"], "delay", 99, "p99"), ["kind", "fetch_date"])
    return groups.select(
        "kind", "fetch_date", "n_lines", "n_late", (F.col("n_late") / F.col("n_lines")).alias("late_share"),
        (F.col("p99") / 1e6).alias("p99_delay_s"), (F.col("longest") / 1e6).alias("max_delay_s"),
    )


def landing_delay_report(spark: SparkSession, root: str) -> DataFrame:
    """How late fetch-log lines reach the lake, to choose how much lateness the streams allow."""
    return landing_delays(read_table(spark, root, "api_responses"))


def recorded_answers(log: DataFrame, most: int) -> DataFrame:
    """``(kind, resource_id, answers)``: each resource's first answers in a log, up to one that needs no retry.

    No more than ``most`` are kept, however often a resource was requested.
    """
    lines = distinct_log(log).select("kind", "resource_id", "fetched_at", "response_id", "url", "status", "body")
    first = top_k_per_group(lines, ["kind", "resource_id"], [F.col("fetched_at"), F.col("response_id")], most, salt_on=["response_id"])
    answers = F.array_sort(F.collect_list(F.struct("position", "url", "status", "body")))
    grouped = first.groupBy("kind", "resource_id").agg(answers.alias("answers"))
    final = F.array_position(F.transform("answers", lambda a: ~is_failure(a["status"])), True)
    return grouped.withColumn("answers", F.when(final > 0, F.slice("answers", 1, final.cast("int"))).otherwise(F.col("answers")))


def fetch_recorded(
    spark: SparkSession,
    root: str,
    ranges: dict[str, list[tuple[int, int]]] | None = None,
    max_attempts: int = 5,
    log_dir: str | None = None,
) -> DataFrame:
    """Fetch id ranges again from a recorded log, as a rehearsal of a fetch that needs no network.

    The n-th request for a resource gets its n-th recorded answer.  ``ranges``
    has inclusive ``(first, last)`` ids for each kind, by default those of all
    recorded resources; ids without a recording give no line.  Returns the
    fetch log written to ``log_dir``, which can be landed like any other.
    """
    requests = recorded_answers(read_table(spark, root, "api_responses"), max_attempts)
    if ranges is not None:
        asked = [id_range_requests(spark, kind, first, last + 1) for kind, spans in ranges.items() for first, last in spans]
        nothing = spark.createDataFrame([], "kind string, resource_id long")
        requests = requests.join(reduce(DataFrame.unionByName, asked, nothing).distinct(), ["kind", "resource_id"], "left_semi")
    lines = fetch_resources(requests, URL_TEMPLATE, max_attempts=max_attempts, backoff=0.0, connect=replay)
    return write_and_read(lines, log_dir or fresh_dir(spark, "fetched"))
