"""One-pass summaries: heavy hitters, stratified samples, set-similarity joins."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestlake.session import shared_dir

# ---------------------------------------------------------------------------
# heavy hitters


def heavy_hitters(df: DataFrame, item: str, min_share: float = 0.01, max_error: float = 0.005) -> DataFrame:
    """Items whose share of rows is at least ``min_share``, with estimated counts.

    One pass with a mergeable frequent-items sketch.  It tracks enough items
    that estimates are within ``max_error / 2`` of the ``N`` non-null rows, so
    every item at ``min_share`` is reported, and no item below
    ``min_share - max_error`` is.
    """
    tracked = math.ceil(7 / max_error)
    reported = min(tracked, math.ceil(1 / (min_share - max_error)))
    items = df.select(F.col(item).alias("item")).where(F.col("item").isNotNull())
    summary = items.agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(item, {reported}, {tracked})").alias("top"))
    top = summary.select("n", F.explode("top").alias("t"))
    return top.where(F.col("t.count") >= (min_share - max_error / 2) * F.col("n")).select(
        F.col("t.item").alias(item), F.col("t.count").cast("bigint").alias("est_rows")
    )


# ---------------------------------------------------------------------------
# sampling


def hash_uniform(*cols, seed: int = 0) -> F.Column:
    """A deterministic pseudo-random number in [0, 1) per row, from its columns and a seed."""
    h = F.xxhash64(*cols, F.lit(seed))
    return h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double") / F.lit(float(2**63))


def stratified_sample(units: DataFrame, stratum: str, fraction: float, seed: int = 0, accuracy: int = 100_000) -> DataFrame:
    """About ``fraction`` of each stratum's units, each unit equally likely, reproducible by seed.

    Units get a seeded hash in [0, 1); each stratum keeps the units below its
    ``fraction`` quantile of those hashes.  The quantile is approximate with
    rank error ``n / accuracy``, so a stratum of ``n`` units keeps
    ``fraction·n ± n/accuracy`` units.  No stratum is ever gathered into one
    task: the quantile is a mergeable sketch.
    """
    cols = units.columns
    u = units.withColumn("__u", hash_uniform(*cols, seed=seed))
    cut = u.groupBy(stratum).agg(F.percentile_approx("__u", fraction, accuracy).alias("__cut"))
    cut = cut.withColumnRenamed(stratum, "__s")
    joined = u.join(cut, u[stratum].eqNullSafe(cut["__s"]))
    return joined.where(F.col("__u") <= F.col("__cut")).select(*cols)


# ---------------------------------------------------------------------------
# set-similarity join


def _band_hashes(items: F.Column, bands: int, rows: int) -> F.Column:
    """One hash per band of ``rows`` MinHash values of an item array."""

    def smallest(seed: int) -> F.Column:
        return F.array_min(F.transform(items, lambda x: F.xxhash64(x, F.lit(seed))))

    return F.array(*(F.xxhash64(*(smallest(b * rows + r) for r in range(rows))) for b in range(bands)))


def jaccard_pairs(
    sets: DataFrame, key: str, items: str, threshold: float = 0.9, min_size: int = 1, rows: int = 8, recall: float = 0.999
) -> DataFrame:
    """Pairs of keys whose item sets have Jaccard similarity >= ``threshold``, with the exact similarity.

    Keys with identical sets are paired directly (similarity 1).  Distinct sets
    are matched by MinHash: two sets are compared if they agree on a band of
    ``rows`` hashes, and there are enough bands to find a pair at the threshold
    with probability ``recall``.  More rows propose fewer dissimilar pairs, so
    the work follows the number of similar sets, however common single items are.
    """
    bands = math.ceil(math.log(1 - recall) / math.log(1 - min(threshold, 0.99) ** rows))
    s = sets.select(F.col(key).alias("k"), F.array_sort(F.array_distinct(items)).alias("items")).where(
        F.size("items") >= min_size
    )
    # The sets feed several branches below; checkpoint them once (one row per key).
    shared_dir(sets.sparkSession)
    s = s.checkpoint(eager=True)
    distinct_sets = s.groupBy("items").agg(F.min("k").alias("rep")).checkpoint(eager=True)
    buckets = distinct_sets.select("rep", F.posexplode(_band_hashes(F.col("items"), bands, rows)).alias("band", "hash"))
    a, b = (buckets.withColumnRenamed("rep", x) for x in "ab")
    cands = a.join(b, ["band", "hash"]).where(F.col("a") < F.col("b")).select("a", "b").distinct()
    items_a, items_b = (distinct_sets.select(F.col("rep").alias(x), F.col("items").alias(f"items_{x}")) for x in "ab")
    inter = F.size(F.array_intersect("items_a", "items_b"))
    jaccard = inter / (F.size("items_a") + F.size("items_b") - inter)
    similar = cands.join(items_a, "a").join(items_b, "b").select("a", "b", jaccard.alias("jaccard"))
    members = s.join(distinct_sets, "items").select("k", "rep")
    members_a, members_b = (members.select(F.col("rep").alias(x), F.col("k").alias(f"k{x}")) for x in "ab")
    across = similar.where(F.col("jaccard") >= threshold).join(members_a, "a").join(members_b, "b").select("ka", "kb", "jaccard")
    same = members_a.join(members_b, F.col("a") == F.col("b")).where(F.col("ka") < F.col("kb")).select(
        "ka", "kb", F.lit(1.0).alias("jaccard")
    )
    return across.unionByName(same).select(
        F.least("ka", "kb").alias(f"{key}_a"), F.greatest("ka", "kb").alias(f"{key}_b"), "jaccard"
    ).distinct()
