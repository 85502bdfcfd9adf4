"""Approximate and sampled views of the catalogue, with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.operators.sketches import heavy_hitters, jaccard_pairs, stratified_sample
from nestlake.plans.catalogue import move_sets, primary_types
from nestlake.plans.history import current_creatures
from nestlake.plans.staging import staging_frame
from nestlake.sources.tables import read_table


def approx_distinct_learners(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct creatures learning any move per version group (HyperLogLog, rsd 1%)."""
    raw = read_table(spark, root, "creature_raw")
    d = raw.select("id", F.explode("moves.version_group_details").alias("ds")).select(
        "id", F.explode("ds.version_group.name").alias("version_group_name")
    ).where(F.col("version_group_name").isNotNull())
    return d.groupBy("version_group_name").agg(F.approx_count_distinct("id", rsd).alias("n_creatures"))


def approx_top_moves(spark: SparkSession, root: str, min_share: float = 0.01, max_error: float = 0.005) -> DataFrame:
    """Heavy-hitter moves among all staged learnings, by a one-pass bounded-error count."""
    moves = staging_frame(read_table(spark, root, "creature_raw"), "stg_moves").where(F.col("move_name").isNotNull())
    return heavy_hitters(moves, "move_name", min_share, max_error)


def moveset_near_duplicates(spark: SparkSession, root: str, threshold: float = 0.9, min_moves: int = 5) -> DataFrame:
    """Pairs of current creatures with nearly identical move sets (Jaccard >= 0.9); one in a thousand may be missed."""
    sets = move_sets(current_creatures(spark, root, ["id", "moves"]))
    return jaccard_pairs(sets, "id", "items", threshold, min_size=min_moves)


def sample_by_type(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """A stratified random sample of current creatures: ``fraction`` of each first-slot type."""
    units = primary_types(current_creatures(spark, root, ["id", "name", "types", "stats"])).select("id", "primary_type").distinct()
    return stratified_sample(units, "primary_type", fraction, seed)
