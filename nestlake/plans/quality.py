"""Data-quality jobs: document rules, dangling references, link consistency.

Reports are ordinary aggregates over the raw tables; link-level checks use
:func:`~nestlake.operators.linkscan.link_occurrences`, which finds every link
at any nesting depth and reads nothing else.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.functions.links import url_id, url_kind
from nestlake.operators.linkscan import link_occurrences
from nestlake.plans.staging import staging_frame
from nestlake.session import fresh_dir
from nestlake.sources.tables import read_table, write_table

RAW_TABLE_NAMES = ("creature_raw", "chain_raw", "type_raw", "trigger_raw")


def _names(arr: str, getter) -> Column:
    return F.filter(F.transform(arr, getter), lambda n: n.isNotNull())


def validation_rules() -> dict[str, Column]:
    """Document rules for creature rows: rule name -> condition that flags a violation."""
    stat_names = F.array_distinct(_names("stats", lambda s: s["stat"]["name"]))
    move_names = _names("moves", lambda m: m["move"]["name"])
    return {
        "null_name": F.col("name").isNull(),
        "name_not_slug": F.col("name").rlike("[^a-z0-9-]"),
        "null_height": F.col("height").isNull(),
        "nonpositive_height": F.col("height") <= 0,
        "bad_stats": F.col("stats").isNull() | (F.size(stat_names) != 6),
        "no_types": F.col("types").isNull() | (F.size("types") == 0),
        "repeated_move": F.size(move_names) != F.size(F.array_distinct(move_names)),
        "bad_species_url": url_id(F.col("species.url")).isNull(),
    }


def with_violations(raw: DataFrame) -> DataFrame:
    """Raw rows plus ``violations``: the names of the rules each row breaks."""
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in validation_rules().items()]
    return raw.withColumn("violations", F.filter(F.array(*flags), lambda x: x.isNotNull()))


def validation_report(checked: DataFrame) -> DataFrame:
    return checked.select("id", "dtinsert", F.explode("violations").alias("rule")).groupBy("id", "dtinsert", "rule").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def entity_validation_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Count rule violations per creature row identity and rule.

    Writes the report and, separately, the rows that break no rule, unchanged,
    so the load can continue with clean rows only.
    """
    raw = read_table(spark, root, "creature_raw")
    checked = with_violations(raw)
    out_dir = out_dir or fresh_dir(spark, "validation")
    write_table(checked.where(F.size("violations") == 0).select(*raw.columns), f"{out_dir}/creature_clean.parquet")
    write_table(validation_report(checked), f"{out_dir}/creature_violations.parquet")
    return spark.read.parquet(f"{out_dir}/creature_violations.parquet")


def all_links(spark: SparkSession, root: str, wanted: dict | None = None) -> DataFrame:
    """Every link occurrence of the four raw tables with ``source_table``.

    ``wanted`` maps a table to a path predicate; tables not in it are skipped.
    """
    tables = RAW_TABLE_NAMES if wanted is None else [t for t in RAW_TABLE_NAMES if t in wanted]
    frames = [
        link_occurrences(read_table(spark, root, t), None if wanted is None else wanted[t]).withColumn("source_table", F.lit(t))
        for t in tables
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def malformed_link_urls(spark: SparkSession, root: str) -> DataFrame:
    """Links whose URL yields no id, by table, field path and URL.

    Occurrences are counted per distinct ``(table, path, url)`` first (a
    combinable count), so each distinct URL is parsed once.
    """
    per_url = all_links(spark, root).groupBy("source_table", "path", "url").agg(F.count(F.lit(1)).alias("n"))
    return per_url.where(url_id("url").isNull())


def link_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Link targets that appear under more than one name across all raw documents.

    Occurrences are first counted per distinct ``(url, name)``; URLs are then
    parsed once each and the small result is grouped by target.
    """
    per_url = all_links(spark, root).groupBy("url", "name").agg(F.count(F.lit(1)).alias("c"))
    links = per_url.select(url_kind("url").alias("kind"), url_id("url").alias("link_id"), "name", "c")
    per = links.where(F.col("link_id").isNotNull()).groupBy("kind", "link_id").agg(
        F.array_sort(F.collect_set("name")).alias("names"), F.sum("c").cast("bigint").alias("n")
    )
    return per.where(F.size("names") > 1)


def _refs(links: DataFrame, check: str, table: str, path_like: str) -> DataFrame:
    per_url = links.where((F.col("source_table") == table) & F.col("path").rlike(path_like)).groupBy("url").agg(
        F.count(F.lit(1)).alias("c")
    )
    return per_url.select(F.lit(check).alias("check"), url_id("url").alias("ref_id"), "c").where(
        F.col("ref_id").isNotNull()
    )


def referential_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """References between raw documents that point at nothing."""
    def matching(pattern: str):
        return lambda path: re.search(pattern, path) is not None

    creature_refs = r"^(species|types\[\]\.type|past_types\[\]\.types\[\]\.type)$"
    chain_refs = r"((^|\.)species|evolution_details\[\]\.trigger)$"
    links = all_links(spark, root, {"creature_raw": matching(creature_refs), "chain_raw": matching(chain_refs)})
    ids = {t: read_table(spark, root, t).select(F.col("id").alias("ref_id")).distinct() for t in RAW_TABLE_NAMES}
    checks = [
        (_refs(links, "chain_species", "chain_raw", r"(^|\.)species$"), ids["creature_raw"]),
        (_refs(links, "creature_type", "creature_raw", r"^(types\[\]|past_types\[\]\.types\[\])\.type$"), ids["type_raw"]),
        (_refs(links, "detail_trigger", "chain_raw", r"evolution_details\[\]\.trigger$"), ids["trigger_raw"]),
        (_refs(links, "variant_species", "creature_raw", r"^species$"), ids["creature_raw"]),
    ]
    dangling = [refs.join(known, "ref_id", "left_anti") for refs, known in checks]
    out = dangling[0]
    for d in dangling[1:]:
        out = out.unionByName(d)
    return out.groupBy("check", "ref_id").agg(F.sum("c").cast("bigint").alias("n"))


def repeated_keys(rows: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Link ``(id, name)`` pairs that occur on more than one row (nulls count as values)."""
    per = rows.groupBy(F.col(id_col).alias("key_id"), F.col(name_col).alias("key_name")).agg(F.count(F.lit(1)).alias("n"))
    return per.where(F.col("n") > 1)


def repeated_key_audit(
    spark: SparkSession, root: str, table: str = "stg_abilities", id_col: str = "ability_id", name_col: str = "ability_name"
) -> DataFrame:
    """Link (id, name) pairs occurring on more than one row of a staging bridge table."""
    from nestlake.plans.staging import STAGING_SPECS

    rows = staging_frame(read_table(spark, root, STAGING_SPECS[table].source), table)
    return repeated_keys(rows, id_col, name_col)
