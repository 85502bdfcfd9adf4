"""Published facts about current creatures, against plain searches over all rows."""

import numpy as np
import pytest

from nestlake.operators.neighbours import nearest_neighbours
from nestlake.plans import catalogue, profiles
from nestlake.plans.evolution import evolution_edges
from nestlake.plans.history import current_creatures
from nestlake.plans.typegraph import damage_edges
from nestlake.sources.tables import read_table


def stats_of(rows):
    """The six values of each id that has them all."""
    found = {}
    for r in rows:
        for s in r.stats or []:
            name = s.stat.name if s is not None and s.stat is not None else None
            if name is not None and s.base_stat is not None:
                key = name.strip(" ").lower()
                mine = found.setdefault(r.id, {})
                mine[key] = max(mine.get(key, s.base_stat), s.base_stat)
    return {i: [x[s] for s in profiles.STATS] for i, x in found.items() if all(s in x for s in profiles.STATS)}


def test_most_similar_by_statistics(spark, lake):
    points = stats_of(current_creatures(spark, lake, ["id", "stats"]).collect())
    ids = np.array(sorted(points))
    values = np.array([points[i] for i in ids], np.float64)
    want = []
    for i, v in zip(ids, values):
        d = ((values - v) ** 2).sum(axis=1)
        order = [j for j in np.lexsort((ids, d)) if ids[j] != i][:5]
        want += [(i, n, ids[j], np.sqrt(d[j])) for n, j in enumerate(order, 1)]
    assert sorted(map(tuple, profiles.similar_by_stats(spark, lake).collect())) == want


@pytest.mark.parametrize("k", [1, 4, 900])
def test_neighbours_over_many_cells(spark, k):
    draw = np.random.default_rng(2)
    points = np.unique(np.concatenate([draw.integers(0, 12, (500, 3)), draw.integers(0, 4000, (200, 3))]), axis=0)
    rows = [(i, *map(int, p), [i * 3 + j for j in range(i % 3 + 1)]) for i, p in enumerate(points)]
    places = spark.createDataFrame(rows, "place long, x long, y long, z long, ids array<long>")
    members = [(m, p) for _, *p, ids in rows for m in ids]
    at, ids = np.array([p for _, p in members], np.float64), np.array([m for m, _ in members])
    found = {r.place: [(x.d, x.id) for x in r.found] for r in nearest_neighbours(places, ["x", "y", "z"], k, cell=40).collect()}
    assert len(found) == len(rows)
    for place, *p, _ in rows:
        d = ((at - p) ** 2).sum(axis=1)
        assert found[place] == [(d[j], ids[j]) for j in np.lexsort((ids, d))[:k]]


def test_a_creature_is_one_candidate_for_each_type(spark, lake, tmp_path):
    schema = read_table(spark, lake, "creature_raw").schema
    # Made up for the test: a type listed twice, and two current rows of one creature.
    stamp = read_table(spark, lake, "creature_raw").first().dtinsert

    def row(i, name, height, types):
        values = {"id": i, "name": name, "height": height, "dtinsert": stamp}
        values["types"] = [(1, (t, None)) for t in types]
        return tuple(values.get(f.name) for f in schema.fields)

    rows = [
        row(1, "b", 30, ["fire", "fire"]), row(1, "a", 30, ["fire"]), row(1, "z", 50, ["ice"]), row(2, None, 40, ["fire"]),
        row(3, "c", 30, ["fire", None]), row(4, "d", 10, ["fire"]), row(5, "e", None, ["fire"]),
    ]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "creature_raw.parquet"))
    found = sorted(map(tuple, catalogue.tallest_per_type(spark, str(tmp_path)).collect()))
    assert found == [("fire", 1, 2, None, 4.0), ("fire", 2, 1, "a", 3.0), ("fire", 3, 3, "c", 3.0), ("ice", 1, 1, "z", 5.0)]


def link_id(link):
    parts = (link.url or "").split("/") if link is not None else []
    return int(parts[-2]) if len(parts) > 1 and parts[-2].lstrip("-").isdigit() else None


def test_move_changes_between_version_groups(spark, lake):
    learned = {}
    for r in current_creatures(spark, lake, ["id", "moves"]).collect():
        for m in r.moves or []:
            for d in (m.version_group_details or []) if m is not None else []:
                group, move = link_id(d.version_group) if d is not None else None, link_id(m.move)
                if group is not None and move is not None:
                    learned.setdefault(r.id, {}).setdefault(group, set()).add(move)
    want = []
    for i, groups in learned.items():
        order = sorted(groups)
        for a, b in zip(order, order[1:]):
            want.append((i, b, a, sorted(groups[b] - groups[a]), sorted(groups[a] - groups[b]), len(groups[a] & groups[b])))
    assert sorted(map(tuple, profiles.version_group_move_changes(spark, lake).collect())) == sorted(want)


def test_profiles_of_current_creatures(spark, lake, tmp_path):
    weak, parents, children = {}, {}, {}
    for r in damage_edges(read_table(spark, lake, "type_raw")).collect():
        weak.setdefault(r.dst, set()).add(r.src)
    for r in evolution_edges(spark, lake).collect():
        if r.parent_species_id is not None and r.child_species_id is not None:
            parents.setdefault(r.child_species_id, set()).add(r.parent_species_id)
            children.setdefault(r.parent_species_id, set()).add(r.child_species_id)
    found = {}
    rows = current_creatures(spark, lake).collect()
    for r in rows:
        p = found.setdefault(r.id, {"names": set(), "height": set(), "weight": set(), "types": set(), "type_ids": set(), "abilities": set(), "moves": set(), "stats": {}})
        p["names"].add(r.name), p["height"].add(r.height), p["weight"].add(r.weight)
        for t in filter(None, r.types or []):
            p["types"].add(t.type and t.type.name), p["type_ids"].add(link_id(t.type))
        for a in filter(None, r.abilities or []):
            p["abilities"].add(a.ability and a.ability.name)
        p["moves"] |= {link_id(m.move) for m in r.moves or [] if m is not None}
        for s in filter(None, r.stats or []):
            if s.stat is not None and s.stat.name is not None and s.base_stat is not None:
                key = s.stat.name.strip(" ").lower()
                p["stats"][key] = max(s.base_stat, p["stats"].get(key, s.base_stat))
    want = []
    for i, p in found.items():
        for x in p.values():
            x.discard(None) if isinstance(x, set) else None
        scaled = [max(p[c]) / 10 if p[c] else None for c in ("height", "weight")]
        against = set().union(*(weak.get(t, set()) for t in p["type_ids"]))
        want.append((
            i, min(p["names"], default=None), *scaled, *(p["stats"].get(s) for s in profiles.STATS), sorted(p["types"]), sorted(p["abilities"]),
            len(p["moves"]), sorted(against), sorted(parents.get(i, ())), sorted(children.get(i, ())),
        ))
    for _ in range(2):  # the second replaces the first
        got = profiles.creature_profile(spark, lake, out_dir=str(tmp_path / "published"))
    assert sorted(map(tuple, got.collect())) == sorted(want)
