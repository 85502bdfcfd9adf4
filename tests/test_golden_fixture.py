"""A nine-creature hand-built lake with known staging row counts and answers.

All documents here are made up for the test.
"""

import datetime as dt
import tempfile

import pytest

from nestlake.plans import questions, staging
from nestlake.schemas import raw_schema
from nestlake.sources.tables import table_path

STAMP = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def link(kind, n, name):
    return {"name": name, "url": f"https://example.invalid/v2/{kind}/{n}/"}


# id, name, height, base_experience, type ids, attack, speed
CREATURES = [
    (1, "sprig", 7, 64, [3], 49, 45),
    (2, "bough", 10, 142, [3], 62, 60),
    (3, "grove", 20, 236, [3, 4], 82, 80),
    (4, "sleet", 6, 70, [1, 2], 52, 65),
    (5, "floe", 11, 150, [1], 90, 50),
    (6, "cinder", 17, 160, [2], 64, 100),
    (7, "mo-mo", 38, 90, [1], 30, 20),
    (8, "pebble", 3, None, [5], 56, 72),
    (10001, "grove-giant", 240, 281, [3, 4], 100, 80),
]
TYPE_NAMES = {1: "ice", 2: "fire", 3: "grass", 4: "water", 5: "normal", 6: "ghost"}
DAMAGE_TO = {1: [3], 2: [1, 3], 3: [4], 4: [2, 6], 5: [], 6: [6]}


def _moves(cid):
    tackle, ember = link("move", 1, "tackle"), link("move", 2, "ember")
    lu, machine = link("move-learn-method", 1, "level-up"), link("move-learn-method", 3, "machine")
    usum, rb = link("version-group", 2, "ultra-sun-ultra-moon"), link("version-group", 1, "red-blue")
    detail = {"move_learn_method": lu, "version_group": usum}
    if cid == 1:
        return [{"move": tackle, "version_group_details": [detail, detail, {"move_learn_method": lu, "version_group": rb}]}]
    if cid in (2, 8):
        return [{"move": tackle, "version_group_details": [detail]}]
    if cid == 4:
        return [{"move": tackle, "version_group_details": [detail]}, {"move": ember, "version_group_details": [detail]}]
    if cid == 7:
        return [{"move": tackle, "version_group_details": [{"move_learn_method": machine, "version_group": usum}]}]
    return []


def _creature(cid, name, height, exp, types, attack, speed):
    species = link("creature-species", 3, "grove") if cid == 10001 else link("creature-species", cid, name)
    return {
        "id": cid, "name": name, "order": cid, "weight": None, "height": height, "is_default": cid < 10000,
        "location_area_encounters": f"https://example.invalid/v2/creature/{cid}/encounters", "base_experience": exp,
        "species": species,
        "abilities": [{"ability": link("ability", 1, "a")}, {"ability": link("ability", 1, "a")},
                      {"ability": link("ability", 2, "b")}] if cid == 1 else [],
        "forms": [link("creature-form", cid, name)],
        "game_indices": [{"version": link("version", 1, "red")}, {"version": link("version", 2, "blue")}] if cid == 1 else [],
        "held_items": None if cid == 8 else ([{"item": link("item", 1, "berry")}] if cid == 4 else []),
        "moves": _moves(cid),
        "past_types": [{"generation": link("generation", 5, "g5"), "types": [
            {"slot": 1, "type": link("type", 5, "normal")}, {"slot": 2, "type": link("type", 1, "ice")}]}] if cid == 8 else [],
        "stats": [{"stat": link("stat", 2, "attack"), "base_stat": attack, "effort": 0},
                  {"stat": link("stat", 3, "speed"), "base_stat": speed, "effort": 0}],
        "types": [{"slot": i + 1, "type": link("type", t, TYPE_NAMES[t])} for i, t in enumerate(types)],
        "dtinsert": STAMP,
    }


def _node(sid, name, details, children=None, depth=1):
    node = {"species": link("creature-species", sid, name), "is_baby": False, "evolution_details": details}
    if depth < 3:
        node["evolves_to"] = children or []
    return node


def _detail(**kw):
    return kw


def _chains():
    trigger = link("evolution-trigger", 1, "level-up")
    c1 = _node(1, "sprig", [], [
        _node(2, "bough", [_detail(min_level=16, trigger=trigger), _detail(min_level=16, trigger=trigger)], [
            _node(3, "grove", [_detail(min_level=32, trigger=trigger), _detail(item=link("item", 1, "stone"))], depth=3)
        ], depth=2)
    ])
    c2 = _node(4, "sleet", [], [
        _node(5, "floe", [_detail(location=link("location", 1, "cave")), _detail(location=link("location", 2, "peak"))], [], depth=2),
        _node(6, "cinder", [], [], depth=2),
    ])
    return [
        {"id": 1, "baby_trigger_item": None, "chain": c1, "dtinsert": STAMP},
        {"id": 2, "baby_trigger_item": None, "chain": c2, "dtinsert": STAMP},
        {"id": 3, "baby_trigger_item": None, "chain": _node(7, "mo-mo", []), "dtinsert": STAMP},
        {"id": 4, "baby_trigger_item": None, "chain": _node(8, "pebble", []), "dtinsert": STAMP},
    ]


def _types():
    out = []
    for tid, name in TYPE_NAMES.items():
        to = [link("type", t, TYPE_NAMES[t]) for t in DAMAGE_TO[tid]]
        frm = [link("type", a, TYPE_NAMES[a]) for a, ts in DAMAGE_TO.items() if tid in ts]
        out.append({"id": tid, "name": name, "damage_relations": {"double_damage_from": frm, "double_damage_to": to},
                    "dtinsert": STAMP})
    return out


def _triggers():
    labels = [{"language": link("language", 1, "en"), "name": "Level up"},
              {"language": link("language", 2, "fr"), "name": "Niveau"}]
    return [{"id": 1, "name": "level-up", "names": labels, "dtinsert": STAMP},
            {"id": 3, "name": "use-item", "names": [], "dtinsert": STAMP}]


def _fill(schema, doc):
    from pyspark.sql.types import ArrayType, StructType

    def conv(dtype, value):
        if value is None:
            return None
        if isinstance(dtype, StructType):
            return tuple(conv(f.dataType, value.get(f.name)) for f in dtype.fields)
        if isinstance(dtype, ArrayType):
            return [conv(dtype.elementType, v) for v in value]
        return value

    return conv(schema, doc)


@pytest.fixture(scope="module")
def golden_lake(spark):
    root = tempfile.mkdtemp(prefix="golden-lake-")
    creatures = [_creature(*c) for c in CREATURES]
    creatures.append(_creature(*CREATURES[0]))  # creature 1 is landed twice
    tables = {"creature_raw": ("creature", creatures), "chain_raw": ("evolution-chain", _chains()),
              "type_raw": ("type", _types()), "trigger_raw": ("evolution-trigger", _triggers())}
    for table, (kind, docs) in tables.items():
        schema = raw_schema(kind)
        spark.createDataFrame([_fill(schema, d) for d in docs], schema).write.mode("overwrite").parquet(table_path(root, table))
    return root


def test_staging_row_counts(spark, golden_lake):
    want = {"stg_entity": 9, "stg_species": 9, "stg_abilities": 10, "stg_forms": 9, "stg_game_versions": 10,
            "stg_items": 9, "stg_moves": 11, "stg_past_types": 10, "stg_stats": 18, "stg_types": 12,
            "stg_damage_from": 8, "stg_damage_to": 8, "stg_triggers": 2, "stg_trigger_names": 3,
            "stg_chain_level1": 4, "stg_chain_level2": 4, "stg_chain_level3": 2}
    got = {name: staging.staging_from_lake(spark, golden_lake, name).count() for name in want}
    assert got == want


def test_question_answers(spark, golden_lake):
    def rows(df):
        return [tuple(r) for r in df.collect()]

    assert rows(questions.q1_tallest(spark, golden_lake)) == [
        ("grove", 2.0), ("cinder", 1.7), ("floe", 1.1), ("bough", 1.0), ("sprig", 0.7), ("sleet", 0.6), ("pebble", 0.3)]
    assert rows(questions.q2_multi_path_count(spark, golden_lake)) == [(2,)]
    assert rows(questions.q3_top_roots_by_type(spark, golden_lake, type_name="ice")) == [("mo-mo", 90), ("sleet", 70)]
    usum = "ultra-sun-ultra-moon"
    assert rows(questions.q4_move_frequency(spark, golden_lake)) == [
        ("tackle", usum, 3), ("ember", usum, 1), ("tackle", "red-blue", 1)]
    assert rows(questions.q4_top_learners(spark, golden_lake, move="tackle", version_group=usum)) == [
        ("pebble", usum, 56), ("sleet", usum, 52), ("sprig", usum, 49)]
    assert rows(questions.q4_top_learners_auto(spark, golden_lake)) == [
        ("pebble", usum, 56), ("sleet", usum, 52), ("sprig", usum, 49)]
    assert rows(questions.q5_largest_gains(spark, golden_lake)) == [
        ("sleet", "floe", "attack", 38), ("sleet", "floe", "attack", 38), ("sleet", "cinder", "speed", 35),
        ("sprig", "bough", "speed", 15), ("sprig", "bough", "attack", 13), ("sleet", "cinder", "attack", 12),
        ("sleet", "floe", "speed", -15)]
    assert rows(questions.q6_type_advantage(spark, golden_lake)) == [("sleet", 11), ("mo-mo", 4), ("sprig", 2)]
    assert rows(questions.q6_type_advantage_distinct(spark, golden_lake)) == [("sleet", 7), ("mo-mo", 4), ("sprig", 2)]
