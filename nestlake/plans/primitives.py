"""The lake's building blocks, each run on its own over the raw tables.

Every staging table and question is composed of a few primitive operations:
scans and writes, projections and filters, unnesting, joins, aggregates,
sorts, unions and scalar functions.  Each job here exercises one of them the
way the lake uses it, over whole tables, so each can be timed and checked
alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.functions.links import url_id
from nestlake.functions.scalars import scale_round, stamp
from nestlake.operators.ranking import asc, desc
from nestlake.plans import staging
from nestlake.plans.fetches import log_lines
from nestlake.plans.questions import StagingInputs, chain_roots
from nestlake.session import fresh_dir
from nestlake.sources.fetch_log import append_landing, landed_rows, read_landing
from nestlake.sources.ingest import parse_documents
from nestlake.sources.tables import read_table, write_table

# ---------------------------------------------------------------------------
# sources and sinks


def jsonl_append(spark: SparkSession, root: str) -> DataFrame:
    """Append landed documents as JSON Lines in two writes to one dataset, then read all back."""
    lines = landed_rows(log_lines(spark, root))
    path = fresh_dir(spark, "jsonl")
    append_landing(lines.where(F.col("kind") == "creature"), path)
    append_landing(lines.where(F.col("kind") != "creature"), path)
    return read_landing(spark, path)


def json_scan(spark: SparkSession, root: str) -> DataFrame:
    """Read landed creature JSON documents with the declared schema (no inference pass)."""
    lines = landed_rows(log_lines(spark, root), ["creature"])
    path = fresh_dir(spark, "jsonscan")
    append_landing(lines, path)
    return parse_documents(read_landing(spark, path, ["creature"]), "creature")


def parquet_scan(spark: SparkSession, root: str) -> DataFrame:
    """Scan the raw type table."""
    return read_table(spark, root, "type_raw")


def parquet_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Write the trigger table over an earlier, different table at the same path; read it back."""
    path = f"{fresh_dir(spark, 'overwrite')}/table"
    write_table(read_table(spark, root, "type_raw").select("id", "name"), path)
    write_table(read_table(spark, root, "trigger_raw"), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# projections and filters


def project_rename(spark: SparkSession, root: str) -> DataFrame:
    """Choose and rename columns: trigger ids and names."""
    raw = read_table(spark, root, "trigger_raw")
    return raw.select(F.col("id").alias("evol_trigger_id"), F.col("name").alias("evol_trigger_name"))


def nested_project(spark: SparkSession, root: str) -> DataFrame:
    """Read struct fields by dotted path: each creature row's species name and URL (null parent gives nulls)."""
    raw = read_table(spark, root, "creature_raw")
    return raw.select("id", F.col("species.name").alias("species_name"), F.col("species.url").alias("species_url"))


def derive_column(spark: SparkSession, root: str) -> DataFrame:
    """Add derived columns: weight in kilograms and height in metres of every entity row."""
    e = StagingInputs(spark, root).stg("stg_entity")
    return e.select(
        "id", "name", "weight", F.round(F.col("weight") * F.lit(0.1), 2).alias("weight_kg"), "height",
        scale_round("height", 10, 2).alias("height_m"),
    )


def drop_column(spark: SparkSession, root: str) -> DataFrame:
    """Remove columns: the entity table without its URL-derived and stamp columns."""
    return StagingInputs(spark, root).stg("stg_entity").drop("location_area_encounters", "dtinsert")


def filter_equals(spark: SparkSession, root: str, type_name: str = "frost") -> DataFrame:
    """Keep rows equal to a literal: creature-type rows of one type."""
    return StagingInputs(spark, root).stg("stg_types").where(F.col("type_name") == type_name)


def filter_conjunction(
    spark: SparkSession, root: str, method: str = "level-up", version_group: str = "aurora-dusk", move: str = "pounce"
) -> DataFrame:
    """Keep rows meeting several predicates: learnings of one move by one method in one version group."""
    m = StagingInputs(spark, root).stg("stg_moves")
    return m.where(
        (F.col("move_learn_method_name") == method) & (F.col("version_group_name") == version_group)
        & (F.col("move_name") == move)
    )


def filter_not_like(spark: SparkSession, root: str, pattern: str = "%-%") -> DataFrame:
    """Drop rows matching a pattern (nulls dropped too): entity rows without a hyphenated name."""
    e = StagingInputs(spark, root).stg("stg_entity")
    return e.where(~F.col("name").like(pattern))


# ---------------------------------------------------------------------------
# unnesting


def unnest_outer(spark: SparkSession, root: str) -> DataFrame:
    """One row per ability element; a null or empty array keeps one row with nulls."""
    return staging.abilities_rows(read_table(spark, root, "creature_raw"))


def unnest_inner(spark: SparkSession, root: str) -> DataFrame:
    """One row per child of a chain root; roots without children give no row."""
    raw = read_table(spark, root, "chain_raw")
    return raw.select(F.col("id").alias("evol_chain_id"), F.explode("chain.evolves_to").alias("n")).select(
        "evol_chain_id", url_id(F.col("n.species.url")).alias("species_id")
    )


def unnest_chained(spark: SparkSession, root: str) -> DataFrame:
    """Unnest moves, then each move's learn details (rows before deduplication)."""
    return staging.moves_rows(read_table(spark, root, "creature_raw"))


def unnest_siblings(spark: SparkSession, root: str) -> DataFrame:
    """Unnest a type's two sibling arrays each on its own (no product): one row per damage link and side."""
    raw = read_table(spark, root, "type_raw")
    sides = []
    for side in ("from", "to"):
        sides.append(
            raw.select(
                F.col("id").alias("type_id"), F.lit(side).alias("side"),
                F.explode_outer(f"damage_relations.double_damage_{side}").alias("l"),
            ).select("type_id", "side", url_id(F.col("l.url")).alias("other_id"), F.col("l.name").alias("other_name"))
        )
    return sides[0].unionByName(sides[1])


def flatten_tree(spark: SparkSession, root: str) -> DataFrame:
    """Evolution-chain nodes at depths 1 to 3 with their parent's species id."""
    levels = staging.chain_levels(read_table(spark, root, "chain_raw"))
    rows = None
    for depth, lv in levels.items():
        parent = url_id(F.col("parent.species.url")) if depth > 1 else F.lit(None).cast("bigint")
        part = lv.select(
            "evol_chain_id", F.lit(depth).alias("depth"), url_id(F.col("node.species.url")).alias("species_id"),
            parent.alias("parent_species_id"),
        )
        rows = part if rows is None else rows.unionByName(part)
    return rows


# ---------------------------------------------------------------------------
# joins


def join_inner(spark: SparkSession, root: str) -> DataFrame:
    """Single-key inner join: entity rows with their current-type rows."""
    s = StagingInputs(spark, root)
    e = s.stg("stg_entity").select("id", "name")
    t = s.stg("stg_types").select(F.col("creature_id").alias("id"), "type_name")
    return e.join(t, "id")


def join_multiway(spark: SparkSession, root: str, type_name: str = "frost") -> DataFrame:
    """Chained joins with a filter between: chain roots of one type with their base experience."""
    s = StagingInputs(spark, root)
    roots = chain_roots(s.stg("stg_entity"), s.stg("stg_chain_level1"))
    typed = s.stg("stg_types").where(F.col("type_name") == type_name).select(F.col("creature_id").alias("id"))
    return roots.join(typed, "id").select("id", "name", "base_experience", "evol_chain_id")


def join_composite_self(spark: SparkSession, root: str) -> DataFrame:
    """Two-key join of two branches of the same tables: root and child statistics per chain and statistic."""
    s = StagingInputs(spark, root)
    e, st = s.stg("stg_entity"), s.stg("stg_stats")

    def side(level: DataFrame, prefix: str) -> DataFrame:
        pairs = e.select("id", "name").join(level.select(F.col("species_id").alias("id"), "evol_chain_id"), "id")
        return pairs.join(st.select(F.col("creature_id").alias("id"), "stat_name", "base_stat"), "id").select(
            "evol_chain_id", "stat_name", F.col("name").alias(f"{prefix}_name"), F.col("base_stat").alias(f"{prefix}_stat")
        )

    return side(s.stg("stg_chain_level1"), "parent").join(side(s.stg("stg_chain_level2"), "child"), ["evol_chain_id", "stat_name"])


def join_aggregate(spark: SparkSession, root: str) -> DataFrame:
    """Attach a per-group count to detail rows: each creature-type row with its type's population."""
    t = StagingInputs(spark, root).stg("stg_types")
    pop = t.groupBy("type_name").agg(F.count(F.lit(1)).alias("population"))
    return t.select("creature_id", "type_name").join(pop, "type_name")


# ---------------------------------------------------------------------------
# aggregates, sorts, unions


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Whole-row deduplication (nulls equal) of the unnested ability rows."""
    return staging.abilities_rows(read_table(spark, root, "creature_raw")).distinct()


def group_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows per key: learnings per learn method and version group."""
    m = StagingInputs(spark, root).stg("stg_moves")
    return m.groupBy("move_learn_method_name", "version_group_name").agg(F.count(F.lit(1)).alias("n"))


def group_having(spark: SparkSession, root: str) -> DataFrame:
    """Groups whose count exceeds a threshold: depth-2 (chain, species) with several condition sets."""
    l2 = StagingInputs(spark, root).stg("stg_chain_level2")
    return l2.groupBy("evol_chain_id", "species_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def group_sum(spark: SparkSession, root: str) -> DataFrame:
    """Sum a measure by key: total base statistics per statistic name."""
    st = StagingInputs(spark, root).stg("stg_stats")
    return st.groupBy("stat_name").agg(F.sum("base_stat").cast("bigint").alias("total"))


def global_count(spark: SparkSession, root: str) -> DataFrame:
    """Count all rows of the entity table, as a one-row frame."""
    return StagingInputs(spark, root).stg("stg_entity").agg(F.count(F.lit(1)).alias("n"))


def sort_rows(spark: SparkSession, root: str) -> DataFrame:
    """Global sort: entity rows by height, tallest first, nulls last, then by id."""
    e = StagingInputs(spark, root).stg("stg_entity").select("id", "name", "height")
    return e.orderBy(desc("height"), asc("id"), asc("name"))


def top_k(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The first k rows of a sort: the k heaviest entity rows."""
    e = StagingInputs(spark, root).stg("stg_entity").select("id", "name", "weight")
    return e.orderBy(desc("weight"), asc("id"), asc("name")).limit(k)


def union_all(spark: SparkSession, root: str) -> DataFrame:
    """Concatenate keeping duplicates: (chain, species) groups with several condition sets at depths 2 and 3."""
    s = StagingInputs(spark, root)

    def multi(level: DataFrame) -> DataFrame:
        return level.groupBy("evol_chain_id", "species_id").count().where(F.col("count") > 1).select(
            "evol_chain_id", "species_id"
        )

    return multi(s.stg("stg_chain_level2")).unionByName(multi(s.stg("stg_chain_level3")))


# ---------------------------------------------------------------------------
# scalar functions


def url_ids(spark: SparkSession, root: str) -> DataFrame:
    """Foreign keys from URLs: each distinct move URL in the raw creatures and its id (null when none)."""
    raw = read_table(spark, root, "creature_raw")
    urls = raw.select(F.explode("moves.move.url").alias("url")).distinct()
    return urls.select("url", url_id("url").alias("id"))


def scale_round_heights(spark: SparkSession, root: str) -> DataFrame:
    """Unit conversion rounded half up: entity heights in metres."""
    e = StagingInputs(spark, root).stg("stg_entity")
    return e.select("id", "height", scale_round("height", 10, 2).alias("height_m"))


def column_delta(spark: SparkSession, root: str) -> DataFrame:
    """Signed difference of two columns: child minus root statistic per chain and statistic."""
    pairs = join_composite_self(spark, root)
    return pairs.select("evol_chain_id", "stat_name", "parent_name", "child_name",
                        (F.col("child_stat") - F.col("parent_stat")).alias("gain"))


def load_stamp(spark: SparkSession, root: str) -> DataFrame:
    """One load instant on every row: the trigger table stamped with the run time."""
    return stamp(project_rename(spark, root))
