"""Staging: raw nested documents -> flat, deduplicated, stamped tables.

Every staging table is a pure transform of one raw table (``raw -> flat``)
followed by :func:`~nestlake.operators.nested.normalize` (whole-row
deduplication and the run stamp).  The transforms only unnest and project,
so each table is one scan, narrow operators and a single deduplicating
shuffle.  Links become ``<x>_id`` (the URL id) and ``<x>_name`` columns.

The ``stg_*`` jobs read the raw table from a lake folder, write the staging
table (bounded file count, overwrite) and return the written rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.functions.links import link_columns, url_id
from nestlake.operators.nested import flatten_tree, normalize
from nestlake.schemas import CHAIN_MAX_DEPTH, EVOLUTION_DETAIL, LINK
from nestlake.session import fresh_dir
from nestlake.sources.tables import read_table, write_and_read

# ---------------------------------------------------------------------------
# creature documents


def entity_rows(creature_raw: DataFrame) -> DataFrame:
    """Top-level scalars of each creature document."""
    return creature_raw.select(
        "id",
        "name",
        "order",
        "weight",
        "height",
        "is_default",
        url_id("location_area_encounters").alias("location_area_encounters"),
        "base_experience",
    )


def species_rows(creature_raw: DataFrame) -> DataFrame:
    """Creature to species link."""
    return creature_raw.select(F.col("id").alias("creature_id"), *link_columns(F.col("species"), "species"))


def _bridge(raw: DataFrame, array_path: str, link_prefix: str) -> DataFrame:
    # Unnesting the sub-path (e.g. ``abilities.ability``) gives the same rows as
    # unnesting the element, and lets the scan read only the needed leaves.
    return raw.select(F.col("id").alias("creature_id"), F.explode_outer(array_path).alias("_l")).select(
        "creature_id", *link_columns(F.col("_l"), link_prefix)
    )


def abilities_rows(creature_raw: DataFrame) -> DataFrame:
    return _bridge(creature_raw, "abilities.ability", "ability")


def forms_rows(creature_raw: DataFrame) -> DataFrame:
    return _bridge(creature_raw, "forms", "forms")


def game_versions_rows(creature_raw: DataFrame) -> DataFrame:
    return _bridge(creature_raw, "game_indices.version", "version")


def items_rows(creature_raw: DataFrame) -> DataFrame:
    return _bridge(creature_raw, "held_items.item", "item")


def types_rows(creature_raw: DataFrame) -> DataFrame:
    return _bridge(creature_raw, "types.type", "type")


def moves_rows(creature_raw: DataFrame) -> DataFrame:
    """One row per creature, move, learn method and version group."""
    m = creature_raw.select(F.col("id").alias("creature_id"), F.explode_outer("moves").alias("m"))
    d = m.select(
        "creature_id",
        F.col("m.move").alias("move"),
        F.explode_outer("m.version_group_details").alias("d"),
    )
    return d.select(
        "creature_id",
        *link_columns(F.col("move"), "move"),
        *link_columns(F.col("d.move_learn_method"), "move_learn_method"),
        *link_columns(F.col("d.version_group"), "version_group"),
    )


def past_types_rows(creature_raw: DataFrame) -> DataFrame:
    """Former types per generation (not the current ``types``)."""
    p = creature_raw.select(F.col("id").alias("creature_id"), F.explode_outer("past_types").alias("p"))
    t = p.select("creature_id", F.col("p.generation").alias("g"), F.explode_outer("p.types").alias("t"))
    return t.select(
        "creature_id",
        *link_columns(F.col("g"), "generation"),
        *link_columns(F.col("t.type"), "type"),
        F.col("t.slot").alias("slot"),
    )


def stats_rows(creature_raw: DataFrame) -> DataFrame:
    """Long format: one row per creature and statistic."""
    s = creature_raw.select(F.col("id").alias("creature_id"), F.explode_outer("stats").alias("s"))
    return s.select(
        "creature_id",
        *link_columns(F.col("s.stat"), "stat"),
        F.col("s.base_stat").alias("base_stat"),
        F.col("s.effort").alias("effort"),
    )


# ---------------------------------------------------------------------------
# type documents: the "deals double damage" graph


def _damage_rows(type_raw: DataFrame, side: str) -> DataFrame:
    return type_raw.select(
        F.col("id").alias("type_id"),
        F.col("name").alias("type_name"),
        F.explode_outer(f"damage_relations.double_damage_{side}").alias("_l"),
    ).select("type_id", "type_name", *link_columns(F.col("_l"), f"damage_{side}"))


def damage_from_rows(type_raw: DataFrame) -> DataFrame:
    return _damage_rows(type_raw, "from")


def damage_to_rows(type_raw: DataFrame) -> DataFrame:
    return _damage_rows(type_raw, "to")


# ---------------------------------------------------------------------------
# evolution triggers


def triggers_rows(trigger_raw: DataFrame) -> DataFrame:
    return trigger_raw.select(F.col("id").alias("evol_trigger_id"), F.col("name").alias("evol_trigger_name"))


def trigger_names_rows(trigger_raw: DataFrame) -> DataFrame:
    """Localised labels: one row per trigger and label, labels unchanged."""
    n = trigger_raw.select(F.col("id").alias("evol_trigger_id"), F.explode_outer("names").alias("n"))
    return n.select(
        "evol_trigger_id",
        url_id(F.col("n.language.url")).alias("language_id"),
        F.col("n.language.name").alias("language"),
        F.col("n.name").alias("name"),
    )


# ---------------------------------------------------------------------------
# evolution chains


def chain_levels(chain_raw: DataFrame, max_depth: int = CHAIN_MAX_DEPTH) -> dict[int, DataFrame]:
    """Chain nodes per depth with ``evol_chain_id``, ``node`` and ``parent``."""
    return flatten_tree(
        chain_raw.select(F.col("id").alias("evol_chain_id"), "chain"),
        root="chain",
        children="evolves_to",
        max_depth=max_depth,
        keep=["evol_chain_id"],
    )


def _detail_columns(detail: Column) -> list[Column]:
    cols: list[Column] = []
    for field in EVOLUTION_DETAIL.fields:
        value = detail.getField(field.name)
        if field.dataType == LINK:
            cols.extend(link_columns(value, field.name))
        else:
            cols.append(value.alias(field.name))
    return cols


def chain_level_rows(chain_raw: DataFrame, depth: int) -> DataFrame:
    """Non-root nodes at ``depth``: one row per node and condition set."""
    if depth < 2:
        raise ValueError("chain_level_rows covers depths 2 and deeper; see chain_root_rows")
    nodes = chain_levels(chain_raw, max_depth=depth)[depth]
    d = nodes.select(
        "evol_chain_id",
        url_id(F.col("node.species.url")).alias("species_id"),
        F.col("node.is_baby").alias("is_baby"),
        F.explode_outer("node.evolution_details").alias("d"),
    )
    return d.select("evol_chain_id", "species_id", "is_baby", *_detail_columns(F.col("d")))


def chain_root_rows(chain_raw: DataFrame) -> DataFrame:
    """Chain roots: one row per root and (unflattened) condition set."""
    r = chain_raw.select(
        F.col("id").alias("evol_chain_id"),
        url_id(F.col("chain.species.url")).alias("species_id"),
        F.col("chain.is_baby").alias("is_baby"),
        F.col("baby_trigger_item.name").alias("baby_trigger_item"),
        url_id(F.col("baby_trigger_item.url")).alias("baby_trigger_item_id"),
        F.explode_outer("chain.evolution_details").alias("evolution_details"),
    )
    return r


# ---------------------------------------------------------------------------
# declarations and jobs


@dataclass(frozen=True)
class StagingSpec:
    """One staging table: its raw source, its transform and its file cap.

    ``shuffle_by`` is for a table with a great many rows per document (see
    :func:`~nestlake.operators.nested.distinct_by_sorting`).
    """

    name: str
    source: str
    transform: Callable[[DataFrame], DataFrame]
    max_files: int = 4
    shuffle_by: tuple[str, ...] = ()


STAGING_SPECS: dict[str, StagingSpec] = {
    s.name: s
    for s in [
        StagingSpec("stg_entity", "creature_raw", entity_rows),
        StagingSpec("stg_species", "creature_raw", species_rows),
        StagingSpec("stg_abilities", "creature_raw", abilities_rows),
        StagingSpec("stg_forms", "creature_raw", forms_rows),
        StagingSpec("stg_game_versions", "creature_raw", game_versions_rows),
        StagingSpec("stg_items", "creature_raw", items_rows),
        StagingSpec("stg_moves", "creature_raw", moves_rows, max_files=10, shuffle_by=("creature_id", "move_id")),
        StagingSpec("stg_past_types", "creature_raw", past_types_rows),
        StagingSpec("stg_stats", "creature_raw", stats_rows),
        StagingSpec("stg_types", "creature_raw", types_rows),
        StagingSpec("stg_damage_from", "type_raw", damage_from_rows),
        StagingSpec("stg_damage_to", "type_raw", damage_to_rows),
        StagingSpec("stg_triggers", "trigger_raw", triggers_rows),
        StagingSpec("stg_trigger_names", "trigger_raw", trigger_names_rows),
        StagingSpec("stg_chain_level1", "chain_raw", chain_root_rows),
        StagingSpec("stg_chain_level2", "chain_raw", lambda raw: chain_level_rows(raw, 2)),
        StagingSpec("stg_chain_level3", "chain_raw", lambda raw: chain_level_rows(raw, 3)),
    ]
}


def staging_frame(raw: DataFrame, name: str, run_ts: dt.datetime | None = None, to_write: bool = False) -> DataFrame:
    """The rows of staging table ``name`` built from its raw table, unwritten.

    With ``to_write``, the plan suits a job that writes all of them: many rows are sorted to find repeats.
    """
    spec = STAGING_SPECS[name]
    return normalize(spec.transform(raw), run_ts, spec.shuffle_by if to_write else ())


def staging_from_lake(
    spark: SparkSession, root: str, name: str, run_ts: dt.datetime | None = None, to_write: bool = False
) -> DataFrame:
    """Staging rows computed in-plan from the raw table in ``root``."""
    spec = STAGING_SPECS[name]
    return staging_frame(read_table(spark, root, spec.source), name, run_ts, to_write)


def build_staging_table(
    spark: SparkSession,
    root: str,
    name: str,
    out_dir: str | None = None,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Build one staging table from ``root``, overwrite it under ``out_dir`` and read it back.

    The table is written in at most its declared number of files.
    """
    out_dir = out_dir or fresh_dir(spark, "staging")
    rows = staging_from_lake(spark, root, name, run_ts, to_write=True)
    return write_and_read(rows, f"{out_dir.rstrip('/')}/{name}", max_files=STAGING_SPECS[name].max_files)


def stg_entity(spark: SparkSession, root: str) -> DataFrame:
    """Entity table: top-level creature scalars, deduplicated and stamped."""
    return build_staging_table(spark, root, "stg_entity")


def stg_species(spark: SparkSession, root: str) -> DataFrame:
    """Creature-to-species bridge."""
    return build_staging_table(spark, root, "stg_species")


def stg_abilities(spark: SparkSession, root: str) -> DataFrame:
    """Creature-to-ability bridge."""
    return build_staging_table(spark, root, "stg_abilities")


def stg_forms(spark: SparkSession, root: str) -> DataFrame:
    """Creature-to-form bridge."""
    return build_staging_table(spark, root, "stg_forms")


def stg_game_versions(spark: SparkSession, root: str) -> DataFrame:
    """Creature-to-game-version bridge."""
    return build_staging_table(spark, root, "stg_game_versions")


def stg_items(spark: SparkSession, root: str) -> DataFrame:
    """Creature-to-held-item bridge."""
    return build_staging_table(spark, root, "stg_items")


def stg_moves(spark: SparkSession, root: str) -> DataFrame:
    """Creature, move, learn method and version group (at most 10 files)."""
    return build_staging_table(spark, root, "stg_moves")


def stg_past_types(spark: SparkSession, root: str) -> DataFrame:
    """Former types per generation."""
    return build_staging_table(spark, root, "stg_past_types")


def stg_stats(spark: SparkSession, root: str) -> DataFrame:
    """Statistics in long format."""
    return build_staging_table(spark, root, "stg_stats")


def stg_types(spark: SparkSession, root: str) -> DataFrame:
    """Creature-to-current-type bridge (no slot)."""
    return build_staging_table(spark, root, "stg_types")


def stg_damage_from(spark: SparkSession, root: str) -> DataFrame:
    """Edges "takes double damage from"."""
    return build_staging_table(spark, root, "stg_damage_from")


def stg_damage_to(spark: SparkSession, root: str) -> DataFrame:
    """Edges "deals double damage to"."""
    return build_staging_table(spark, root, "stg_damage_to")


def stg_triggers(spark: SparkSession, root: str) -> DataFrame:
    """Evolution trigger ids and names."""
    return build_staging_table(spark, root, "stg_triggers")


def stg_trigger_names(spark: SparkSession, root: str) -> DataFrame:
    """Localised trigger labels."""
    return build_staging_table(spark, root, "stg_trigger_names")


def stg_chain_level1(spark: SparkSession, root: str) -> DataFrame:
    """Chain roots with their baby trigger item and condition sets."""
    return build_staging_table(spark, root, "stg_chain_level1")


def stg_chain_level2(spark: SparkSession, root: str) -> DataFrame:
    """Children of chain roots, one row per distinct condition set."""
    return build_staging_table(spark, root, "stg_chain_level2")


def stg_chain_level3(spark: SparkSession, root: str) -> DataFrame:
    """Grandchildren of chain roots, one row per distinct condition set."""
    return build_staging_table(spark, root, "stg_chain_level3")
