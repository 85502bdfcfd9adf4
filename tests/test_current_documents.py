"""Jobs over current documents: small made-up tables, and what they send between tasks."""

import json

import pytest
from pyspark.sql import functions as F

from nestlake.plans import catalogue, profiles
from nestlake.schemas import DOC_SCHEMAS


def _link(kind, number, name):
    return {"name": name, "url": f"https://api.example.invalid/v2/{kind}/{number}/"}


def _move(number, name, *details):
    found = [{"move_learn_method": _link("method", 1, m), "version_group": _link("version-group", v, f"v{v}")} for m, v in details]
    return {"move": _link("move", number, name), "version_group_details": found}


@pytest.fixture(scope="module")
def small_lake(spark, tmp_path_factory):
    """Creature 1 has an old load and a repeated new one, creature 2 a single load; all made up for the test."""
    glow, hop, dig = {"ability": _link("ability", 7, "glow")}, (3, "hop"), (4, "dig")
    new = {"id": 1, "name": "a", "abilities": [glow], "moves": [_move(*hop, ("level-up", 1), ("level-up", 2), ("egg", 1)), _move(*dig, ("egg", 2))]}
    rows = [
        ("2024-01-01", {"id": 1, "name": "a", "abilities": [glow, glow], "moves": [_move(5, "nap", ("tutor", 1))]}),
        ("2024-02-01", new), ("2024-02-01", new),
        ("2024-01-01", {"id": 2, "name": "b", "abilities": [glow], "moves": [_move(*hop, ("level-up", 2))]}),
    ]
    raw = spark.createDataFrame([(t, json.dumps(d)) for t, d in rows], "t string, body string")
    root = str(tmp_path_factory.mktemp("lake"))
    raw.select(F.from_json("body", DOC_SCHEMAS["creature"]).alias("d"), F.to_timestamp("t").alias("dtinsert")).select(
        "d.*", "dtinsert"
    ).write.parquet(f"{root}/creature_raw.parquet")
    return root


def _joined_after(df, work):
    """Whether the expression ``work`` is computed below the join with the latest loads, before any shuffle."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return 0 <= plan.index("Join") < plan.index(work)


def test_ability_popularity_joins_fingerprints_not_documents(spark, small_lake):
    got = catalogue.ability_popularity(spark, small_lake)
    assert _joined_after(got, "sha2(")
    assert [tuple(r) for r in got.collect()] == [("ability", 7, "glow", 2, 2)]


def test_profiles_join_facts_not_documents(spark, small_lake):
    current = profiles.current_creatures(spark, small_lake, ["id", "dtinsert", "name", "height", "weight", profiles.profile_facts()])
    assert _joined_after(current, "regexp_extract(")
    edges = spark.createDataFrame([], "src long, dst long")
    got = {r.id: (r.name, r.abilities, r.n_moves) for r in profiles.profiles(current, edges, edges).collect()}
    assert got == {1: ("a", ["glow"], 2), 2: ("b", ["glow"], 1)}


def test_moves_by_method_pivot_joins_learnings_not_documents(spark, small_lake):
    got = catalogue.moves_by_method_pivot(spark, small_lake)
    assert _joined_after(got, "regexp_extract(")
    assert sorted(tuple(r) for r in got.collect()) == [(3, "hop", 2, 1, 0, 0, 0), (4, "dig", 0, 1, 0, 0, 0)]


def test_move_changes_join_learnings_not_documents(spark, small_lake):
    got = profiles.version_group_move_changes(spark, small_lake)
    assert _joined_after(got, "regexp_extract(")
    assert [tuple(r) for r in got.collect()] == [(1, 2, 1, [4], [], 1)]


def test_move_popularity_joins_learnings_not_documents(spark, small_lake):
    got = catalogue.move_popularity(spark, small_lake)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert _joined_after(got, "regexp_extract(") and "Expand" not in plan
    assert sorted(tuple(r) for r in got.collect()) == [(3, "hop", "egg", 1, 1), (3, "hop", "level-up", 2, 2), (4, "dig", "egg", 1, 1)]
