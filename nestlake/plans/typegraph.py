"""Jobs over the "deals double damage to" graph of types.

The type catalogue is a small, fixed domain (it does not grow with the
number of creatures), so the all-pairs outputs here (the damage matrix) are
bounded by it; creature-level jobs never pair creatures with creatures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.functions.links import url_id
from nestlake.operators.graph import pagerank, shortest_path_lengths
from nestlake.plans.history import current_creatures
from nestlake.sources.tables import read_table


def damage_edges(type_raw: DataFrame) -> DataFrame:
    """Distinct edges ``src -> dst``: ``dst``'s URL id listed in ``src``'s double_damage_to."""
    e = type_raw.select(F.col("id").alias("src"), F.explode("damage_relations.double_damage_to.url").alias("u"))
    return e.select("src", url_id("u").alias("dst")).where(F.col("dst").isNotNull()).distinct()


def type_reachability(spark: SparkSession, root: str) -> DataFrame:
    """Shortest chains of double-damage advantage between any two types."""
    edges = damage_edges(read_table(spark, root, "type_raw"))
    paths = shortest_path_lengths(edges)
    return paths.select(F.col("src").alias("source_id"), F.col("dst").alias("target_id"), "hops")


def type_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Rock-paper-scissors triangles ``a -> b -> c -> a``, listed once with ``a`` the smallest id."""
    e = damage_edges(read_table(spark, root, "type_raw"))
    ab = e.select(F.col("src").alias("a"), F.col("dst").alias("b")).where(F.col("a") < F.col("b"))
    bc = e.select(F.col("src").alias("b"), F.col("dst").alias("c"))
    ca = e.select(F.col("src").alias("c"), F.col("dst").alias("a"))
    paths = ab.join(bc, "b").where((F.col("c") > F.col("a")) & (F.col("c") != F.col("b")))
    return paths.join(ca, ["c", "a"], "left_semi").select("a", "b", "c").distinct()


def type_effectiveness_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Attacker-by-defender damage multipliers, checking both sides of each relation agree."""
    raw = read_table(spark, root, "type_raw")
    ids = raw.select(F.col("id")).distinct()
    to_side = damage_edges(raw).select(F.col("src").alias("attacker_id"), F.col("dst").alias("defender_id"))
    frm = raw.select(F.col("id").alias("defender_id"), F.explode("damage_relations.double_damage_from.url").alias("u"))
    from_side = frm.select(url_id("u").alias("attacker_id"), "defender_id").where(F.col("attacker_id").isNotNull()).distinct()
    stated = to_side.withColumn("t", F.lit(True)).join(
        from_side.withColumn("f", F.lit(True)), ["attacker_id", "defender_id"], "full"
    )
    # The matrix has one cell per ordered pair of types.
    cells = ids.select(F.col("id").alias("attacker_id")).crossJoin(ids.select(F.col("id").alias("defender_id")))
    m = cells.join(stated, ["attacker_id", "defender_id"], "left")
    t = F.coalesce(F.col("t"), F.lit(False))
    f = F.coalesce(F.col("f"), F.lit(False))
    return m.select(
        "attacker_id", "defender_id",
        F.when(t | f, F.lit(2.0)).otherwise(F.lit(1.0)).alias("multiplier"),
        (t == f).alias("agree"),
    )


def type_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of types over the double-damage graph (damping 0.85)."""
    raw = read_table(spark, root, "type_raw")
    vertices = raw.select(F.col("id").alias("vertex")).distinct()
    ranks = pagerank(vertices, damage_edges(raw))
    return ranks.select(F.col("vertex").alias("type_id"), "rank")


def advantage_matchups(spark: SparkSession, root: str) -> DataFrame:
    """For each current creature, how many current creatures its types deal double damage to.

    Creatures are never paired with creatures.  Each creature's *target type
    set* (types its own types beat) and each creature's *own type set* are
    both subsets of the bounded type catalogue; distinct sets are matched on
    a shared type, and the number of creatures per own-type set is summed.
    """
    current = current_creatures(spark, root, ["id", "types"])
    edges = damage_edges(read_table(spark, root, "type_raw"))
    own = current.select("id", F.explode("types.type.url").alias("u")).select("id", url_id("u").alias("t")).where(
        F.col("t").isNotNull()
    )
    own_sets = own.groupBy("id").agg(F.array_sort(F.collect_set("t")).alias("own"))
    targets = own.join(edges.withColumnRenamed("src", "t"), "t").groupBy("id").agg(
        F.array_sort(F.collect_set("dst")).alias("targets")
    )
    per_own_set = own_sets.groupBy("own").agg(F.count(F.lit(1)).alias("n"))
    target_sets = targets.select("targets").distinct()
    by_type_t = target_sets.select("targets", F.explode("targets").alias("b"))
    by_type_o = per_own_set.select("own", "n", F.explode("own").alias("b"))
    overlap = by_type_t.join(by_type_o, "b").select("targets", "own", "n").distinct()
    reach = overlap.groupBy("targets").agg(F.sum("n").alias("n_targets"))
    ids = current.select("id").distinct()
    per_id = ids.join(targets, "id", "left").join(reach, "targets", "left")
    return per_id.select("id", F.coalesce(F.col("n_targets"), F.lit(0)).cast("bigint").alias("n_targets"))
