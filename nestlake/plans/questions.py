"""The six analytical questions over the staging tables.

A *root* is a chain root: a staging entity row paired with a chain-root row
whose species id equals the entity id.  Every matching pair counts, so the
multiplicities of the staging tables carry into the answers on purpose.

Staging inputs are computed in-plan from the raw tables, so Catalyst prunes
the scans to the leaves each question reads and pushes the literal filters
(type, method, statistic, move) below the joins.  Joins are plain equi-joins;
those with learnings, which may be many more than the scan's size suggests, are
merge joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.functions.scalars import scale_round
from nestlake.operators.ranking import asc, desc, top_k
from nestlake.plans.staging import STAGING_SPECS, staging_frame
from nestlake.sources.tables import read_if_written, read_table


class StagingInputs:
    """Staging frames for the questions.

    By default they are built in-plan from the raw tables of ``root``.  With
    ``staging_dir`` (e.g. the ``staging/`` folder written by a lake refresh)
    the written staging tables are read instead, and no document is unnested
    again.
    """

    def __init__(self, spark: SparkSession, root: str, staging_dir: str | None = None):
        self.spark = spark
        self.root = root
        self.staging_dir = staging_dir
        self._raw: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_table(self.spark, self.root, name)
        return self._raw[name]

    def stg(self, name: str) -> DataFrame:
        if self.staging_dir:
            written = read_if_written(self.spark, f"{self.staging_dir.rstrip('/')}/{name}")
            if written is None:
                written = read_table(self.spark, self.staging_dir, name)
            return written.drop("dtinsert")
        return staging_frame(self.raw(STAGING_SPECS[name].source), name).drop("dtinsert")


def chain_roots(entity: DataFrame, level1: DataFrame) -> DataFrame:
    """Entity rows that are chain roots, one row per matching pair."""
    return entity.join(level1.select(F.col("species_id").alias("id"), "evol_chain_id"), "id")


# ---------------------------------------------------------------------------
# Q1


def tallest(entity: DataFrame, k: int = 10, exclude_pattern: str | None = "%-%") -> DataFrame:
    """The ``k`` tallest entity rows, height in metres; optionally drop names like a pattern."""
    rows = entity
    if exclude_pattern is not None:
        rows = rows.where(F.col("name").isNotNull() & ~F.col("name").like(exclude_pattern))
    rows = rows.select("name", scale_round("height", 10, 2).alias("height_m"))
    return top_k(rows, k, [desc("height_m"), asc("name")])


def q1_tallest(spark: SparkSession, root: str, staging_dir: str | None = None) -> DataFrame:
    """The ten tallest creatures whose name has no hyphen, in metres."""
    return tallest(StagingInputs(spark, root, staging_dir).stg("stg_entity"))


def q1_tallest_all(spark: SparkSession, root: str, staging_dir: str | None = None) -> DataFrame:
    """The ten tallest creatures of any name, in metres."""
    return tallest(StagingInputs(spark, root, staging_dir).stg("stg_entity"), exclude_pattern=None)


# ---------------------------------------------------------------------------
# Q2


def multi_path_count(level2: DataFrame, level3: DataFrame, entity: DataFrame) -> DataFrame:
    """Species reachable by more than one distinct condition set, counted per depth."""

    def groups(level: DataFrame) -> DataFrame:
        return level.groupBy("evol_chain_id", "species_id").count().where(F.col("count") > 1).select("species_id")

    both = groups(level2).unionByName(groups(level3))
    joined = both.join(entity.select(F.col("id").alias("species_id")), "species_id")
    return joined.agg(F.count(F.lit(1)).alias("n_species"))


def q2_multi_path_count(spark: SparkSession, root: str, staging_dir: str | None = None) -> DataFrame:
    """Count creatures reachable at depth 2 or 3 by more than one condition set."""
    s = StagingInputs(spark, root, staging_dir)
    return multi_path_count(s.stg("stg_chain_level2"), s.stg("stg_chain_level3"), s.stg("stg_entity"))


# ---------------------------------------------------------------------------
# Q3


def top_roots_by_type(roots: DataFrame, types: DataFrame, type_name: str = "frost", k: int = 5) -> DataFrame:
    typed = types.where(F.col("type_name") == type_name).select(F.col("creature_id").alias("id"))
    rows = roots.join(typed, "id").select("name", "base_experience")
    return top_k(rows, k, [desc("base_experience"), asc("name")])


def q3_top_roots_by_type(
    spark: SparkSession, root: str, type_name: str = "frost", k: int = 5, staging_dir: str | None = None
) -> DataFrame:
    """The chain roots of one type with the highest base experience."""
    s = StagingInputs(spark, root, staging_dir)
    roots = chain_roots(s.stg("stg_entity"), s.stg("stg_chain_level1"))
    return top_roots_by_type(roots, s.stg("stg_types"), type_name, k)


# ---------------------------------------------------------------------------
# Q4


def move_frequency(roots: DataFrame, moves: DataFrame, method: str = "level-up") -> DataFrame:
    """Learnings by a method among roots, counted per move and version group.

    A small compressed scan may unnest to a great many learnings, which the
    planner's size estimate misses, so they are merged and never broadcast.
    """
    learned = moves.where(F.col("move_learn_method_name") == method).select(
        F.col("creature_id").alias("id"), "move_name", "version_group_name"
    )
    counts = roots.select("id").join(learned.hint("merge"), "id").groupBy("move_name", "version_group_name").agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.orderBy(desc("n"), asc("move_name"), asc("version_group_name"))


def q4_move_frequency(
    spark: SparkSession, root: str, method: str = "level-up", staging_dir: str | None = None
) -> DataFrame:
    """How often each move is learned by a method among chain roots, per version group."""
    s = StagingInputs(spark, root, staging_dir)
    roots = chain_roots(s.stg("stg_entity"), s.stg("stg_chain_level1"))
    return move_frequency(roots, s.stg("stg_moves"), method)


def top_learners(
    roots: DataFrame,
    moves: DataFrame,
    stats: DataFrame,
    target: tuple[str, str] | DataFrame,
    stat_name: str = "attack",
    method: str = "level-up",
    k: int = 5,
) -> DataFrame:
    """Roots learning a (move, version group) by ``method``, ranked by a statistic.

    ``target`` is either a literal ``(move_name, version_group_name)`` pair,
    which becomes a filter pushed into the scan, or a frame of such rows
    (e.g. computed by another query), which is semi-joined so that the pair
    never travels through the Spark driver.
    """
    chosen = moves.where(F.col("move_learn_method_name") == method)
    if isinstance(target, tuple):
        move, version_group = target
        chosen = chosen.where((F.col("move_name") == move) & (F.col("version_group_name") == version_group))
    else:
        chosen = chosen.join(
            target,
            (chosen["move_name"].eqNullSafe(target["move_name"]))
            & (chosen["version_group_name"].eqNullSafe(target["version_group_name"])),
            "left_semi",
        )
    learned = chosen.select(F.col("creature_id").alias("id"), "version_group_name")
    stat = stats.where(F.col("stat_name") == stat_name).select(F.col("creature_id").alias("id"), "base_stat")
    rows = roots.select("id", "name").join(learned.hint("merge"), "id").join(stat.hint("merge"), "id")
    return top_k(rows.select("name", "version_group_name", "base_stat"), k, [desc("base_stat"), asc("name")])


def q4_top_learners(
    spark: SparkSession,
    root: str,
    move: str = "pounce",
    version_group: str = "aurora-dusk",
    staging_dir: str | None = None,
) -> DataFrame:
    """The five roots with the highest attack that learn a move by level-up in a version group."""
    s = StagingInputs(spark, root, staging_dir)
    roots = chain_roots(s.stg("stg_entity"), s.stg("stg_chain_level1"))
    return top_learners(roots, s.stg("stg_moves"), s.stg("stg_stats"), (move, version_group))


def q4_top_learners_auto(spark: SparkSession, root: str, staging_dir: str | None = None) -> DataFrame:
    """As q4_top_learners, for the most frequent (move, version group) among roots."""
    s = StagingInputs(spark, root, staging_dir)
    roots = chain_roots(s.stg("stg_entity"), s.stg("stg_chain_level1"))
    moves = s.stg("stg_moves")
    first = move_frequency(roots, moves).limit(1).select("move_name", "version_group_name")
    return top_learners(roots, moves, s.stg("stg_stats"), first)


# ---------------------------------------------------------------------------
# Q5


def largest_gains(
    entity: DataFrame,
    level1: DataFrame,
    level2: DataFrame,
    stats: DataFrame,
    k: int = 7,
    distinct_rows: bool = False,
) -> DataFrame:
    """Statistic gains from a chain root to each direct child, largest first."""
    stat = stats.select(F.col("creature_id").alias("id"), "stat_name", "base_stat")

    def side(level: DataFrame, prefix: str) -> DataFrame:
        pairs = entity.select("id", "name").join(level.select(F.col("species_id").alias("id"), "evol_chain_id"), "id")
        return pairs.join(stat, "id").select(
            "evol_chain_id",
            "stat_name",
            F.col("name").alias(f"{prefix}_name"),
            F.col("base_stat").alias(f"{prefix}_stat"),
        )

    rows = side(level1, "parent").join(side(level2, "child"), ["evol_chain_id", "stat_name"]).select(
        "parent_name", "child_name", "stat_name", (F.col("child_stat") - F.col("parent_stat")).alias("gain")
    )
    if distinct_rows:
        rows = rows.distinct()
    return top_k(rows, k, [desc("gain"), asc("parent_name"), asc("child_name"), asc("stat_name")])


def q5_largest_gains(spark: SparkSession, root: str, staging_dir: str | None = None) -> DataFrame:
    """The seven largest statistic gains from a chain root to a direct child."""
    s = StagingInputs(spark, root, staging_dir)
    return largest_gains(s.stg("stg_entity"), s.stg("stg_chain_level1"), s.stg("stg_chain_level2"), s.stg("stg_stats"))


def q5_largest_gains_distinct(spark: SparkSession, root: str, staging_dir: str | None = None) -> DataFrame:
    """As q5_largest_gains, each (parent, child, statistic, gain) once."""
    s = StagingInputs(spark, root, staging_dir)
    return largest_gains(
        s.stg("stg_entity"), s.stg("stg_chain_level1"), s.stg("stg_chain_level2"), s.stg("stg_stats"),
        distinct_rows=True,
    )


# ---------------------------------------------------------------------------
# Q6


def type_advantage(
    roots: DataFrame, types: DataFrame, damage_to: DataFrame, k: int = 10, distinct_targets: bool = False
) -> DataFrame:
    """Roots whose types deal double damage to the largest population of creatures."""
    edges = types.select("creature_id", "type_id", "type_name").join(
        damage_to.select("type_id", "damage_to_name"), "type_id"
    ).select(F.col("creature_id").alias("id"), "type_name", "damage_to_name")
    group_cols = ["id", "name", "damage_to_name"] if distinct_targets else ["id", "name", "type_name", "damage_to_name"]
    groups = roots.select("id", "name").join(edges, "id").select(*group_cols).distinct()
    population = types.groupBy(F.col("type_name").alias("damage_to_name")).agg(F.count(F.lit(1)).alias("pop"))
    scored = groups.join(population, "damage_to_name").groupBy("name").agg(F.sum("pop").cast("bigint").alias("score"))
    return top_k(scored, k, [desc("score"), asc("name")])


def q6_type_advantage(spark: SparkSession, root: str, staging_dir: str | None = None) -> DataFrame:
    """The ten roots whose types deal double damage to the most creatures, per own-type edge."""
    s = StagingInputs(spark, root, staging_dir)
    roots = chain_roots(s.stg("stg_entity"), s.stg("stg_chain_level1"))
    return type_advantage(roots, s.stg("stg_types"), s.stg("stg_damage_to"))


def q6_type_advantage_distinct(spark: SparkSession, root: str, staging_dir: str | None = None) -> DataFrame:
    """As q6_type_advantage, each target type once per root."""
    s = StagingInputs(spark, root, staging_dir)
    roots = chain_roots(s.stg("stg_entity"), s.stg("stg_chain_level1"))
    return type_advantage(roots, s.stg("stg_types"), s.stg("stg_damage_to"), distinct_targets=True)
