"""Catalogue analytics over current creature documents.

*Current* rows are each id's rows from its latest load
(:func:`~nestlake.operators.versions.latest_rows`).  The jobs unnest the
arrays they need straight from the nested documents, so each is one pruned
scan, the latest-version join and a handful of partial aggregations.
Per-group rankings use the skew-safe operators of
:mod:`nestlake.operators.grouping`; pair counts use
:mod:`nestlake.operators.pairs`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.functions.links import url_id
from nestlake.functions.scalars import scale_round
from nestlake.operators.grouping import dense_rank_desc, percent_rank_asc, top_k_per_group
from nestlake.operators.pairs import cooccurrence_counts
from nestlake.operators.ranking import asc, desc, top_k
from nestlake.plans.history import current_creatures
from nestlake.operators.versions import latest_projection, row_fingerprint
from nestlake.sources.tables import read_table

# Learn-method names that get their own column in the method pivot, with the
# column each one fills.
PIVOT_METHODS = {"level-up": "level_up", "egg": "egg", "tutor": "tutor", "machine": "machine"}


def learnings(spark: SparkSession, root: str) -> DataFrame:
    """(id, load, move, method, version group) per learn detail of a current creature.

    Null elements and links, and moves without an id, are skipped.
    """

    def details(m: Column) -> Column:
        known = F.filter(m["version_group_details"], lambda d: d["move_learn_method"].isNotNull())
        return F.transform(known, lambda d: F.struct(
            d["move_learn_method"]["name"].alias("method_name"), url_id(d["version_group"]["url"]).alias("version_group_id")
        ))

    learned = F.transform("moves", lambda m: F.struct(
        url_id(m["move"]["url"]).alias("move_id"), m["move"]["name"].alias("move_name"), details(m).alias("details")
    ))
    current = current_creatures(spark, root, ["id", "dtinsert", learned.alias("learned")])
    moves = current.select("id", "dtinsert", F.inline("learned")).where(F.col("move_id").isNotNull())
    return moves.select("id", "dtinsert", "move_id", "move_name", F.inline("details"))


def type_population(spark: SparkSession, root: str) -> DataFrame:
    """Count current creatures per (type, slot), flagging types the type table knows."""
    current = current_creatures(spark, root, ["id", "types"])
    t = current.select("id", F.explode("types").alias("t"))
    rows = t.select(
        "id", url_id(F.col("t.type.url")).alias("type_id"), F.col("t.type.name").alias("type_name"),
        F.col("t.slot").alias("slot"),
    )
    counts = rows.groupBy("type_id", "type_name", "slot").agg(F.countDistinct("id").alias("n_creatures"))
    known = read_table(spark, root, "type_raw").select(F.col("id").alias("type_id")).distinct().withColumn("__k", F.lit(True))
    return counts.join(known, counts["type_id"] == known["type_id"], "left").select(
        counts["type_id"], "type_name", "slot", "n_creatures", F.coalesce(F.col("__k"), F.lit(False)).alias("known_type")
    )


def move_popularity(spark: SparkSession, root: str) -> DataFrame:
    """How many current creatures learn each move by each learn method."""
    move = ["move_id", "move_name", "method_name"]
    # A creature has one latest load, so grouping by both keeps the rows where they are.
    each = learnings(spark, root).groupBy("id", "dtinsert", *move).agg(
        F.collect_set("version_group_id").alias("version_group_ids")
    )
    # The first version group of each creature stands for the creature.
    groups = each.select(*move, F.posexplode_outer("version_group_ids").alias("at", "version_group_id"))
    counts = groups.groupBy(*move, "version_group_id").agg(F.count(F.when(F.coalesce("at", F.lit(0)) == 0, 1)).alias("n"))
    return counts.groupBy(*move).agg(
        F.sum("n").alias("n_creatures"), F.count("version_group_id").alias("n_version_groups")
    )


def moves_by_method_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Per move, distinct current creatures learning it by each method, methods as columns."""
    learned = learnings(spark, root)
    method_col = F.coalesce(
        F.create_map(*[x for k, v in PIVOT_METHODS.items() for x in (F.lit(k), F.lit(v))])[F.col("method_name")],
        F.lit("other"),
    )
    who = learned.select("move_id", method_col.alias("method"), "id", "dtinsert").distinct()
    counts = who.groupBy("move_id").pivot("method", list(PIVOT_METHODS.values()) + ["other"]).count().fillna(0)
    names = learned.groupBy("move_id").agg(F.min("move_name").alias("move_name"))
    return names.join(counts, "move_id").select(
        "move_id", "move_name", *[F.col(c).cast("bigint").alias(c) for c in list(PIVOT_METHODS.values()) + ["other"]]
    )


def exclusive_moves(spark: SparkSession, root: str) -> DataFrame:
    """Moves that exactly one current creature can learn."""
    current = current_creatures(spark, root, ["id", "moves"])
    moves = current.select("id", F.explode("moves.move").alias("mv")).where(F.col("mv").isNotNull()).select(
        "id", url_id(F.col("mv.url")).alias("move_id"), F.col("mv.name").alias("move_name")
    ).where(F.col("move_id").isNotNull())
    per = moves.groupBy("move_id").agg(
        F.countDistinct("id").alias("__n"), F.min("move_name").alias("move_name"), F.min("id").alias("creature_id")
    )
    return per.where(F.col("__n") == 1).select("move_id", "move_name", "creature_id")


def move_sets(current: DataFrame) -> DataFrame:
    """Per creature id, its distinct non-null move URL ids (any method, any version group)."""
    moves = current.select("id", F.explode("moves.move.url").alias("u")).select("id", url_id("u").alias("move_id"))
    return moves.where(F.col("move_id").isNotNull()).groupBy("id").agg(
        F.array_sort(F.collect_set("move_id")).alias("items")
    )


def move_cooccurrence_top(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k move pairs most often learnable together by one current creature."""
    pairs = cooccurrence_counts(move_sets(current_creatures(spark, root, ["id", "moves"])))
    pairs = pairs.where(F.col("n") >= 2).select(
        F.col("item_a").alias("move_a"), F.col("item_b").alias("move_b"), F.col("n").alias("n_creatures")
    )
    return top_k(pairs, k, [desc("n_creatures"), asc("move_a"), asc("move_b")])


def primary_types(current: DataFrame) -> DataFrame:
    """Per current row: its stat total and first-slot type (least name if several)."""
    slot1 = F.filter("types", lambda t: (t["slot"] == 1) & t["type"]["name"].isNotNull())
    total = F.aggregate(
        F.filter("stats", lambda s: s["base_stat"].isNotNull()), F.lit(None).cast("bigint"),
        lambda acc, s: F.coalesce(acc, F.lit(0).cast("bigint")) + s["base_stat"],
    )
    return current.select(
        "id", "name",
        F.array_min(F.transform(slot1, lambda t: t["type"]["name"])).alias("primary_type"),
        total.alias("total"),
    )


def stat_totals_ranked(spark: SparkSession, root: str) -> DataFrame:
    """Rank current creatures by base-stat total within their first-slot type."""
    rows = primary_types(current_creatures(spark, root, ["id", "name", "types", "stats"])).distinct()
    ranked = dense_rank_desc(rows, ["primary_type"], "total", out="type_rank")
    return ranked.select("id", "name", "primary_type", "total", F.col("type_rank").cast("int"))


def tallest_per_type(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k tallest current creatures of each type.

    A creature is one candidate per type name, with its greatest height among
    the current rows that list the type, and the least name at that height.
    """
    current = current_creatures(spark, root, ["id", "name", "height", "types"]).where(F.col("height").isNotNull())
    rows = current.select("id", "name", "height", F.explode("types.type.name").alias("type_name")).where(F.col("type_name").isNotNull())
    heights = rows.groupBy("type_name", "id", "height").agg(F.min("name").alias("name"))
    candidates = heights.groupBy("type_name", "id").agg(F.max_by("name", "height").alias("name"), F.max("height").alias("height"))
    ranked = top_k_per_group(candidates, ["type_name"], [desc("height"), asc("id")], k)
    return ranked.select(
        "type_name", F.col("position").cast("int"), "id", "name", scale_round("height", 10, 2).alias("height_m")
    )


def type_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count current creatures per combination of two types held together."""
    current = current_creatures(spark, root, ["id", "types"])
    names = current.select("id", F.explode("types.type.name").alias("t")).where(F.col("t").isNotNull())
    baskets = names.groupBy("id").agg(F.array_sort(F.collect_set("t")).alias("items"))
    # A creature holds a few types, so its pairs are few as well.
    pairs = baskets.select("items", F.explode("items").alias("type_a")).select("type_a", F.explode("items").alias("type_b"))
    return pairs.where(F.col("type_a") < F.col("type_b")).groupBy("type_a", "type_b").agg(
        F.count(F.lit(1)).alias("n_creatures")
    )


def _name_set(arr) -> F.Column:
    names = F.filter(F.transform(arr, lambda t: t["type"]["name"]), lambda n: n.isNotNull())
    names = F.coalesce(names, F.array().cast("array<string>"))
    return F.array_sort(F.array_distinct(names))


def past_type_changes(spark: SparkSession, root: str) -> DataFrame:
    """Current creatures whose types in an earlier generation differ from their current types."""
    current = current_creatures(spark, root, ["id", "types", "past_types"])
    p = current.select("id", _name_set(F.col("types")).alias("now_types"), F.explode("past_types").alias("p")).where(
        F.col("p.generation.name").isNotNull()
    )
    rows = p.select(
        "id", F.col("p.generation.name").alias("generation_name"), _name_set(F.col("p.types")).alias("then_types"),
        "now_types",
    ).where(F.col("then_types") != F.col("now_types"))
    return rows.select(
        "id", "generation_name", "then_types", "now_types",
        F.array_sort(F.array_except("now_types", "then_types")).alias("added"),
        F.array_sort(F.array_except("then_types", "now_types")).alias("removed"),
    ).distinct()


def version_presence(spark: SparkSession, root: str) -> DataFrame:
    """Current creatures appearing in each game version, and how many are default forms."""
    current = current_creatures(spark, root, ["id", "is_default", "game_indices"])
    v = current.select("id", "is_default", F.explode("game_indices.version").alias("v")).where(F.col("v").isNotNull())
    per_id = v.select(
        url_id(F.col("v.url")).alias("version_id"), F.col("v.name").alias("version_name"), "id", "is_default"
    ).groupBy("version_id", "version_name", "id").agg(F.max(F.coalesce(F.col("is_default"), F.lit(False))).alias("d"))
    return per_id.groupBy("version_id", "version_name").agg(
        F.count(F.lit(1)).alias("n_creatures"), F.count(F.when(F.col("d"), 1)).alias("n_default")
    )


def ability_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Current creatures per ability and per held item.

    ``n_rows`` counts occurrences over distinct current rows, so rows are told
    apart by a fingerprint of the whole row; only the fingerprint and the
    links are shuffled, not whole documents.
    """
    raw = read_table(spark, root, "creature_raw")

    def links(what: str, array: str) -> Column:
        found = F.transform(F.filter(array, lambda l: l.isNotNull()), lambda l: F.struct(
            F.lit(what).alias("what"), url_id(l["url"]).alias("link_id"), l["name"].alias("link_name")
        ))
        return F.coalesce(found, F.array().cast("array<struct<what:string,link_id:bigint,link_name:string>>"))

    both = F.concat(links("ability", "abilities.ability"), links("item", "held_items.item")).alias("links")
    current = latest_projection(raw, ["id", "dtinsert", row_fingerprint(raw).alias("fp"), both]).distinct()
    rows = current.select("id", F.inline("links"))
    return rows.groupBy("what", "link_id", "link_name").agg(
        F.countDistinct("id").alias("n_creatures"), F.count(F.lit(1)).alias("n_rows")
    )


def stat_values(current: DataFrame) -> DataFrame:
    """Distinct (id, stat_name, base_stat) of current rows, name and value non-null."""
    s = current.select("id", F.explode("stats").alias("s"))
    return s.select("id", F.col("s.stat.name").alias("stat_name"), F.col("s.base_stat").alias("base_stat")).where(
        F.col("stat_name").isNotNull() & F.col("base_stat").isNotNull()
    ).distinct()


def stat_percentile_rank(spark: SparkSession, root: str) -> DataFrame:
    """Place every current creature's statistics within the distribution of that statistic."""
    values = stat_values(current_creatures(spark, root, ["id", "stats"]))
    return percent_rank_asc(values, ["stat_name"], "base_stat", out="pct").select("id", "stat_name", "base_stat", "pct")


def approx_stat_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of each statistic over current creatures (rank error <= 1/accuracy)."""
    values = stat_values(current_creatures(spark, root, ["id", "stats"]))
    agg = values.groupBy("stat_name").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("base_stat", [0.25, 0.5, 0.75], accuracy).alias("q")
    )
    return agg.select(
        "stat_name", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")
    )
