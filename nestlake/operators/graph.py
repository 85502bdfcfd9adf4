"""Graph algorithms over edge-list DataFrames.

All are iterative DataFrame plans: each round is a join plus an aggregate,
and the round's result is checkpointed to the cluster's shared checkpoint
folder so the lineage (and the plan) stays one round deep and a lost
executor recomputes one round, not the whole history.  The Spark driver only
sees one count per round to decide whether to stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestlake.session import fresh_dir, shared_dir
from nestlake.sources.tables import write_and_read


def _cut(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shortest_path_lengths(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(src, dst, hops)`` for every pair joined by a directed path of one or more edges.

    Level-synchronous breadth-first search from all sources at once: round
    ``d`` extends the pairs first reached at distance ``d - 1`` by one edge and
    keeps only pairs not reached before, so the first distance found is the
    shortest.  ``src == dst`` appears only for vertices on a cycle.
    """
    e = edges.select(F.col(src).alias("mid"), F.col(dst).alias("dst")).where(
        F.col("mid").isNotNull() & F.col("dst").isNotNull()
    ).distinct()
    e = _cut(e)
    frontier = _cut(e.select(F.col("mid").alias("src"), "dst"))
    reached = frontier.withColumn("hops", F.lit(1))
    hops = 1
    while True:
        hops += 1
        step = frontier.select("src", F.col("dst").alias("mid")).join(e, "mid").select("src", "dst").distinct()
        new = _cut(step.join(reached.select("src", "dst"), ["src", "dst"], "left_anti"))
        if new.isEmpty():
            break
        reached = _cut(reached.unionByName(new.withColumn("hops", F.lit(hops))))
        frontier = new
    return reached.select(F.col("src").alias(src), F.col("dst").alias(dst), F.col("hops").cast("int"))


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(vertex, component)``: the least vertex id of each vertex's component.

    Contraction: every round points each vertex to the first among itself and
    its neighbours, and replaces edges by those between the vertices pointed to.
    The first round goes by id, which settles stars around their least vertex;
    later ones go in random order, which about halves even a long path.  Each
    round works on a smaller graph, written to the shared folder.
    """
    spark = edges.sparkSession
    folder = fresh_dir(spark, "components")
    ends = edges.select(F.col(a).alias("v"), F.col(b).alias("n")).where(F.col("v").isNotNull() & F.col("n").isNotNull())
    both = ends.unionByName(ends.select(F.col("n").alias("v"), F.col("v").alias("n"))).distinct()
    left = members = write_and_read(both, f"{folder}/edges-0")
    roots = members.select("v", F.col("v").alias("root")).distinct()
    left = left.where(F.col("v") != F.col("n"))
    round_ = 0
    while not left.isEmpty():
        round_ += 1
        rank = F.lit(0) if round_ == 1 else F.xxhash64("id", F.lit(round_))
        near = left.select("v", F.col("n").alias("id")).unionByName(left.select("v", F.col("v").alias("id")))
        step = near.groupBy("v").agg(F.min(F.struct(rank.alias("rank"), "id"))["id"].alias("to"))
        step = write_and_read(step, f"{folder}/step-{round_}")
        moved = step.select(F.col("v").alias("root"), "to")
        roots = roots.join(moved, "root", "left").select("v", F.coalesce("to", "root").alias("root"))
        other = step.select(F.col("v").alias("n"), F.col("to").alias("m"))
        pairs = left.join(step, "v").join(other, "n").select(F.col("to").alias("v"), F.col("m").alias("n"))
        left = write_and_read(pairs.where(F.col("v") != F.col("n")).distinct(), f"{folder}/edges-{round_}")
    roots = write_and_read(roots, f"{folder}/roots")
    least = roots.groupBy("root").agg(F.min("v").alias("component"))
    return roots.join(least, "root").select(F.col("v").alias("vertex"), "component")


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, doublings: int = 8) -> DataFrame:
    """PageRank with uniform teleport and dangling mass, as ``(vertex, rank)``.

    Because teleport and dangling mass are both spread uniformly, the ranks
    are proportional to ``1 · Σ_k (damping·P)^k`` (``P`` the row-normalised
    adjacency), normalised to sum 1.  The series is summed by doubling:
    ``U_2m = U_m + U_m·T_m`` and ``T_2m = T_m·T_m`` with ``T_m = (damping·P)^m``,
    each a sparse matrix product (a join on the inner index and a sum).
    ``doublings`` rounds sum ``2**doublings`` terms; the remainder is below
    ``damping**(2**doublings)`` relative.  Only vertex pairs joined by a path
    are ever materialised.
    """
    v = vertices.select(F.col("vertex").alias("i")).distinct()
    e = edges.select(F.col("src").alias("i"), F.col("dst").alias("j")).distinct().join(v, "i", "left_semi").join(
        v.withColumnRenamed("i", "j"), "j", "left_semi"
    )
    out_deg = e.groupBy("i").agg(F.count(F.lit(1)).alias("deg"))
    t = _cut(e.join(out_deg, "i").select("i", "j", (F.lit(damping) / F.col("deg")).alias("w")))
    u = _cut(v.select("i", F.col("i").alias("j"), F.lit(1.0).alias("w")))

    def times(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.withColumnRenamed("j", "k").withColumnRenamed("w", "lw").join(
            right.withColumnRenamed("i", "k").withColumnRenamed("w", "rw"), "k"
        ).groupBy("i", "j").agg(F.sum(F.col("lw") * F.col("rw")).alias("w"))

    for round_ in range(doublings):
        u = _cut(u.unionByName(times(u, t)).groupBy("i", "j").agg(F.sum("w").alias("w")))
        if round_ < doublings - 1:
            t = _cut(times(t, t).where(F.col("w") > 0))
    col_sums = u.groupBy(F.col("j").alias("vertex")).agg(F.sum("w").alias("s"))
    # Attach the single-row grand total to every vertex to normalise.
    total = col_sums.agg(F.sum("s").alias("total"))
    return col_sums.crossJoin(F.broadcast(total)).select("vertex", (F.col("s") / F.col("total")).alias("rank"))
