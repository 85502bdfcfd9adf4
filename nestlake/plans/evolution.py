"""Jobs over evolution chains: edges, closure, tree shapes, triggers, gains, families."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.functions.links import url_id
from nestlake.operators.graph import connected_components, shortest_path_lengths
from nestlake.plans.history import current_creatures
from nestlake.plans.staging import chain_level_rows, chain_levels
from nestlake.sources.tables import read_table


def edge_rows(chain_raw: DataFrame) -> DataFrame:
    """One row per parent-to-child edge occurrence, with the child's condition sets."""
    levels = chain_levels(chain_raw)
    rows = []
    for depth in (2, 3):
        lv = levels[depth]
        rows.append(
            lv.select(
                "evol_chain_id",
                url_id(F.col("parent.species.url")).alias("parent_species_id"),
                url_id(F.col("node.species.url")).alias("child_species_id"),
                F.lit(depth).alias("child_depth"),
                F.col("node.evolution_details").alias("details"),
            )
        )
    return rows[0].unionByName(rows[1])


def evolution_edge_table(chain_raw: DataFrame) -> DataFrame:
    keys = ["evol_chain_id", "parent_species_id", "child_species_id", "child_depth"]
    d = edge_rows(chain_raw).select(*keys, F.explode_outer("details").alias("d"))
    return d.groupBy(*keys).agg(F.countDistinct("d").alias("n_condition_sets"))


def evolution_edges(spark: SparkSession, root: str) -> DataFrame:
    """Flatten every chain tree into parent-to-child evolution edges at all depths."""
    return evolution_edge_table(read_table(spark, root, "chain_raw"))


def evolution_closure(spark: SparkSession, root: str) -> DataFrame:
    """All ancestor-descendant species pairs with their shortest distance."""
    edges = edge_rows(read_table(spark, root, "chain_raw")).select(
        F.col("parent_species_id").alias("src"), F.col("child_species_id").alias("dst")
    )
    paths = shortest_path_lengths(edges)
    return paths.select(F.col("src").alias("ancestor_id"), F.col("dst").alias("descendant_id"), F.col("hops").alias("distance"))


def chain_shape(spark: SparkSession, root: str) -> DataFrame:
    """Per chain: depth, size, leaves, widest branching, babies and rows."""
    raw = read_table(spark, root, "chain_raw")
    levels = chain_levels(raw)
    # Every row has a root node; a row whose chain is null has a root with a null id.
    nodes = levels[1].select("evol_chain_id", F.lit(1).alias("depth"), url_id(F.col("node.species.url")).alias("sid"))
    for depth in (2, 3):
        nodes = nodes.unionByName(
            levels[depth].select("evol_chain_id", F.lit(depth).alias("depth"), url_id(F.col("node.species.url")).alias("sid"))
        )
    nodes = nodes.distinct()
    edges = edge_rows(raw).select(
        "evol_chain_id", (F.col("child_depth") - 1).alias("depth"), F.col("parent_species_id").alias("sid"),
        F.col("child_species_id").alias("child"),
    ).distinct()
    # Distinct children per node, a null child id counting as one value.
    children = edges.groupBy("evol_chain_id", "depth", "sid").agg(F.count(F.lit(1)).alias("n_children"))
    key = [nodes["evol_chain_id"] == children["evol_chain_id"], nodes["depth"] == children["depth"],
           nodes["sid"].eqNullSafe(children["sid"])]
    per_node = nodes.join(children, key[0] & key[1] & key[2], "left").select(
        nodes["evol_chain_id"], nodes["depth"], F.coalesce(children["n_children"], F.lit(0)).alias("n_children")
    )
    shape = per_node.groupBy("evol_chain_id").agg(
        F.max("depth").alias("max_depth"),
        F.count(F.lit(1)).alias("n_nodes"),
        F.count(F.when(F.col("n_children") == 0, 1)).alias("n_leaves"),
        F.max("n_children").alias("max_children"),
    )
    per_chain = raw.groupBy(F.col("id").alias("evol_chain_id")).agg(
        F.coalesce(F.max(F.col("chain.is_baby")), F.lit(False)).alias("has_baby"), F.count(F.lit(1)).alias("n_rows")
    )
    return per_chain.join(shape, "evol_chain_id", "left").select(
        "evol_chain_id", F.col("max_depth").cast("int"), F.coalesce("n_nodes", F.lit(0)).cast("bigint").alias("n_nodes"),
        F.coalesce("n_leaves", F.lit(0)).cast("bigint").alias("n_leaves"),
        F.coalesce("max_children", F.lit(0)).cast("bigint").alias("max_children"), "has_baby", "n_rows",
    )


def evolution_trigger_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per trigger: condition sets, level requirements, and whether the trigger table knows it."""
    raw = read_table(spark, root, "chain_raw")
    sets = chain_level_rows(raw, 2).distinct().unionByName(chain_level_rows(raw, 3).distinct())
    agg = sets.groupBy("trigger_id", "trigger_name").agg(
        F.count(F.lit(1)).alias("n_sets"),
        F.count("min_level").alias("n_with_level"),
        F.min("min_level").alias("min_level_min"),
        F.max("min_level").alias("min_level_max"),
        F.avg("min_level").alias("min_level_avg"),
    )
    known = read_table(spark, root, "trigger_raw").select(F.col("id").alias("__tid")).distinct()
    return agg.join(known, agg["trigger_id"] == known["__tid"], "left").select(
        "trigger_id", "trigger_name", "n_sets", "n_with_level", "min_level_min", "min_level_max", "min_level_avg",
        F.col("__tid").isNotNull().alias("known_trigger"),
    )


def level_condition_sets(chain_raw: DataFrame) -> DataFrame:
    """Distinct condition sets of depth-2 and depth-3 nodes with the parent species, trigger and ``min_level``."""
    levels = chain_levels(chain_raw)
    sets = None
    for depth in (2, 3):
        rows = levels[depth].select(
            "evol_chain_id",
            F.lit(depth).alias("depth"),
            url_id(F.col("parent.species.url")).alias("parent_species_id"),
            url_id(F.col("node.species.url")).alias("species_id"),
            F.explode_outer("node.evolution_details").alias("d"),
        )
        sets = rows if sets is None else sets.unionByName(rows)
    return sets.distinct().select(
        "evol_chain_id", "depth", "parent_species_id", "species_id",
        url_id(F.col("d.trigger.url")).alias("trigger_id"),
        F.col("d.trigger.name").alias("trigger_name"),
        F.col("d.min_level").alias("min_level"),
    )


def level_profile(sets: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per depth and trigger: the spread of ``min_level`` and how many sets do not rise above the parent's level.

    A depth-3 condition set does not rise when its ``min_level`` is at most
    the lowest ``min_level`` among its parent's own condition sets in the
    same chain; such chains need a look.  Quartiles come from a mergeable
    sketch (rank error at most 1/accuracy), so no group's values are gathered
    into one task.
    """
    parent_level = sets.where(F.col("depth") == 2).groupBy("evol_chain_id", "species_id").agg(
        F.min("min_level").alias("parent_min_level")
    )
    p = parent_level.alias("p")
    s = sets.alias("s")
    on = (
        (F.col("s.depth") == 3)
        & (F.col("s.evol_chain_id") == F.col("p.evol_chain_id"))
        & F.col("s.parent_species_id").eqNullSafe(F.col("p.species_id"))
    )
    joined = s.join(p, on, "left").select("s.*", "p.parent_min_level")
    not_rising = F.col("min_level") <= F.col("parent_min_level")
    agg = joined.groupBy("depth", "trigger_id", "trigger_name").agg(
        F.count(F.lit(1)).alias("n_sets"),
        F.count("min_level").alias("n_with_level"),
        F.min("min_level").alias("min_level_min"),
        F.percentile_approx("min_level", [0.25, 0.5, 0.75], accuracy).alias("q"),
        F.max("min_level").alias("min_level_max"),
        F.count(F.when(not_rising, 1)).alias("n_not_above_parent"),
    )
    return agg.select(
        "depth", "trigger_id", "trigger_name", "n_sets", "n_with_level", "min_level_min",
        F.col("q")[0].alias("min_level_p25"), F.col("q")[1].alias("min_level_median"),
        F.col("q")[2].alias("min_level_p75"), "min_level_max", "n_not_above_parent",
    )


def evolution_level_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile level requirements per chain depth and trigger, counting sets whose level does not rise with depth."""
    return level_profile(level_condition_sets(read_table(spark, root, "chain_raw")))


def stat_gain_all_depths(spark: SparkSession, root: str) -> DataFrame:
    """Statistic gains along every evolution edge, from current creature documents."""
    edges = edge_rows(read_table(spark, root, "chain_raw")).where(
        F.col("parent_species_id").isNotNull() & F.col("child_species_id").isNotNull()
    ).groupBy("parent_species_id", "child_species_id").agg(F.min("child_depth").alias("child_depth"))
    current = current_creatures(spark, root, ["id", "stats"])
    s = current.select("id", F.explode("stats").alias("s")).select(
        "id", F.col("s.stat.name").alias("stat_name"), F.col("s.base_stat").alias("v")
    ).where(F.col("stat_name").isNotNull() & F.col("v").isNotNull())
    values = s.groupBy("id", "stat_name").agg(F.max("v").alias("v"))
    par = values.select(F.col("id").alias("parent_species_id"), "stat_name", F.col("v").alias("pv"))
    chi = values.select(F.col("id").alias("child_species_id"), "stat_name", F.col("v").alias("cv"))
    rows = edges.join(par, "parent_species_id").join(chi, ["child_species_id", "stat_name"])
    return rows.select(
        "parent_species_id", "child_species_id", "stat_name", (F.col("cv") - F.col("pv")).alias("gain"),
        F.col("child_depth").cast("int"),
    )


def species_components(spark: SparkSession, root: str) -> DataFrame:
    """Families: connected components of evolution edges and creature-to-species links."""
    evo = edge_rows(read_table(spark, root, "chain_raw")).select(
        F.col("parent_species_id").alias("a"), F.col("child_species_id").alias("b")
    )
    spec = read_table(spark, root, "creature_raw").select(F.col("id").alias("a"), url_id("species.url").alias("b"))
    edges = evo.unionByName(spec).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("vertex").alias("vertex_id"), "component", "size")
