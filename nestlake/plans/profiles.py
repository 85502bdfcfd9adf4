"""What is published about each current creature: look-alikes, profile and move changes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestlake.functions.links import url_id
from nestlake.functions.scalars import scale_round
from nestlake.operators.grouping import top_k_per_group
from nestlake.operators.neighbours import nearest_neighbours
from nestlake.plans.evolution import evolution_edges
from nestlake.plans.history import current_creatures
from nestlake.plans.typegraph import damage_edges
from nestlake.session import fresh_dir
from nestlake.sources.tables import commit_parts, read_table, write_and_read, write_part

STATS = ("hp", "attack", "defense", "focus", "resolve", "speed")


def stat_columns(current: DataFrame) -> DataFrame:
    """Per id, the greatest value of each statistic over its current rows, null without one.

    Letter case and outer spaces of a statistic's name don't matter.
    """
    rows = current.select("id", F.explode_outer("stats").alias("s"))
    rows = rows.select("id", F.lower(F.trim("s.stat.name")).alias("stat"), F.col("s.base_stat").alias("value"))
    return rows.groupBy("id").agg(*(F.max(F.when(F.col("stat") == s, F.col("value"))).alias(s) for s in STATS))


def similar_by_stats(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For every current creature, the ``k`` others with the most similar statistics.

    Creatures that lack one of the six statistics are left out.  Those with
    equal statistics lie at one place, whose neighbours are found once; of the
    creatures at a place only the first ``k + 1`` can be anybody's neighbours.
    """
    stats = stat_columns(current_creatures(spark, root, ["id", "stats"])).dropna()
    stats = write_and_read(stats, fresh_dir(spark, "stats"))
    first = top_k_per_group(stats, STATS, [F.col("id")], k + 1, salt_on=["id"])
    places = first.groupBy(*STATS).agg(F.collect_list("id").alias("ids")).withColumn("place", F.monotonically_increasing_id())
    places = write_and_read(places, fresh_dir(spark, "places"))
    near = nearest_neighbours(places, STATS, k + 1).join(places.drop("ids"), "place").drop("place")
    others = F.slice(F.filter("found", lambda x: x["id"] != F.col("id")), 1, k)
    rows = stats.join(near, list(STATS)).select("id", F.posexplode(others).alias("at", "x"))
    return rows.select(
        "id", (F.col("at") + 1).cast("int").alias("position"), F.col("x.id").alias("neighbour_id"), F.sqrt("x.d").alias("distance")
    )


def version_group_move_changes(spark: SparkSession, root: str) -> DataFrame:
    """Moves that each current creature gained and lost between successive version groups.

    The rows of a creature are its version groups, each with its set of moves;
    both are bounded by the catalogue, so they are put in order in one task.
    """
    learned = F.transform("moves", lambda m: F.struct(
        url_id(m["move"]["url"]).alias("move_id"),
        F.transform(m["version_group_details"], lambda d: url_id(d["version_group"]["url"])).alias("version_group_ids"),
    ))
    # A creature has one latest load, so grouping by both keeps the rows where they are.
    current = current_creatures(spark, root, ["id", "dtinsert", learned.alias("learned")])
    moves = current.select("id", "dtinsert", F.inline("learned"))
    moves = moves.select("id", "dtinsert", "move_id", F.explode("version_group_ids").alias("version_group_id")).dropna()
    sets = moves.groupBy("id", "dtinsert", "version_group_id").agg(F.collect_set("move_id").alias("moves"))
    order = Window.partitionBy("id", "dtinsert").orderBy("version_group_id")
    pairs = sets.select(
        "id", "version_group_id", "moves", F.lag("version_group_id").over(order).alias("prev_version_group_id"), F.lag("moves").over(order).alias("before")
    ).where(F.col("prev_version_group_id").isNotNull())
    return pairs.select(
        "id", "version_group_id", "prev_version_group_id",
        F.array_sort(F.array_except("moves", "before")).alias("gained"),
        F.array_sort(F.array_except("before", "moves")).alias("lost"),
        F.size(F.array_intersect("moves", "before")).cast("long").alias("n_kept"),
    )


def _facts(array: str, kind: str, name: Callable[[Column], Column] | None, number: Callable[[Column], Column] | None) -> Column:
    """Each element of an array as a fact ``(kind, name, number)``; a null array has none."""

    def fact(x: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), (name(x) if name else F.lit(None)).cast("string").alias("name"),
            (number(x) if number else F.lit(None)).cast("long").alias("number"),
        )

    return F.coalesce(F.transform(array, fact), F.array().cast("array<struct<kind:string,name:string,number:bigint>>"))


def _set_of(kind: str, field: str) -> Column:
    return F.array_sort(F.collect_set(F.when(F.col("fact.kind") == kind, F.col(f"fact.{field}"))))


def profile_facts() -> Column:
    """All that a document says of its creature's statistics, types, abilities and moves, as ``facts``."""
    return F.concat(
        _facts("stats", "stat", lambda x: F.lower(F.trim(x["stat"]["name"])), lambda x: x["base_stat"]),
        _facts("types", "type", lambda x: x["type"]["name"], lambda x: url_id(x["type"]["url"])),
        _facts("abilities", "ability", lambda x: x["ability"]["name"], None),
        _facts("moves", "move", None, lambda x: url_id(x["move"]["url"])),
    ).alias("facts")


def profiles(current: DataFrame, damage: DataFrame, evolutions: DataFrame) -> DataFrame:
    """One wide row for each creature of ``current``, whose documents come as :func:`profile_facts`.

    ``damage`` has the edges ``src -> dst`` between types, and ``evolutions`` those between species.
    All nested facts are unnested at once and gathered by mergeable aggregates,
    in one scan and one shuffle: a creature has one latest load, whose rows are together.  What a creature is weak to depends on its set of
    types alone, so it is looked up once for each such set.
    """
    rows = current.select("id", "dtinsert", "name", "height", "weight", F.explode_outer("facts").alias("fact"))
    stats = [F.max(F.when((F.col("fact.kind") == "stat") & (F.col("fact.name") == s), F.col("fact.number"))).alias(s) for s in STATS]
    wide = rows.groupBy("id", "dtinsert").agg(
        F.min("name").alias("name"), scale_round(F.max("height"), 10, 2).alias("height_m"), scale_round(F.max("weight"), 10, 2).alias("weight_kg"),
        *stats, _set_of("type", "name").alias("types"), _set_of("ability", "name").alias("abilities"),
        F.size(_set_of("move", "number")).cast("long").alias("n_moves"), _set_of("type", "number").alias("type_ids"),
    ).drop("dtinsert")
    wide = write_and_read(wide, fresh_dir(current.sparkSession, "profiles"))
    against = wide.select("type_ids").distinct().select("type_ids", F.explode("type_ids").alias("dst")).join(damage, "dst")
    against = against.groupBy("type_ids").agg(F.array_sort(F.collect_set("src")).alias("weak_to"))
    parents = evolutions.groupBy(F.col("dst").alias("id")).agg(F.array_sort(F.collect_set("src")).alias("evolves_from"))
    children = evolutions.groupBy(F.col("src").alias("id")).agg(F.array_sort(F.collect_set("dst")).alias("evolves_to"))
    out = wide.join(against, "type_ids", "left").join(parents, "id", "left").join(children, "id", "left").drop("type_ids")
    nothing = F.array().cast("array<bigint>")
    return out.withColumns({c: F.coalesce(c, nothing) for c in ("weak_to", "evolves_from", "evolves_to")})


def creature_profile(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publish one wide row for each current creature, in place of the profiles published before in ``out_dir``."""
    out_dir = out_dir or fresh_dir(spark, "published")
    current = current_creatures(spark, root, ["id", "dtinsert", "name", "height", "weight", profile_facts()])
    evolutions = evolution_edges(spark, root).select(F.col("parent_species_id").alias("src"), F.col("child_species_id").alias("dst"))
    part = write_part(profiles(current, damage_edges(read_table(spark, root, "type_raw")), evolutions), out_dir, "creature_profile")
    commit_parts(spark, out_dir, {"creature_profile": [part]})
    return read_table(spark, out_dir, "creature_profile")
