"""Approximate, sampled and similarity jobs checked against exact brute force."""

import math
from collections import Counter
from itertools import combinations

from nestlake.operators.sketches import heavy_hitters, jaccard_pairs, stratified_sample
from nestlake.plans import approximate, catalogue, fetches
from nestlake.plans.sql import load_sql
from tests.compare import duckdb_rows

def test_distinct_learners_within_five_percent(spark, lake):
    got = {r[0]: r[1] for r in approximate.approx_distinct_learners(spark, lake).collect()}
    _, exact = duckdb_rows(
        "SELECT d.version_group.name AS g, count(DISTINCT id) FROM (SELECT id, unnest(m.version_group_details) AS d "
        "FROM (SELECT id, unnest(moves) AS m FROM creature_raw)) WHERE d.version_group.name IS NOT NULL GROUP BY g",
        lake,
    )
    assert set(got) == {g for g, _ in exact}
    for g, n in exact:
        assert abs(got[g] - n) <= 0.05 * n


def test_heavy_hitters_on_skewed_rows(spark):
    # One item holds a third of all rows; many rare items fill the rest.
    rows = [("hot",)] * 3000 + [(f"rare-{i % 4000}",) for i in range(6000)] + [("warm",)] * 200 + [(None,)] * 50
    df = spark.createDataFrame(rows, "item string").repartition(7)
    got = {r[0]: r[1] for r in heavy_hitters(df, "item").collect()}
    assert set(got) == {"hot", "warm"}
    n = 9200
    assert abs(got["hot"] - 3000) <= 0.005 * n and abs(got["warm"] - 200) <= 0.005 * n


def _brute_pairs(sets, threshold, min_size):
    out = {}
    items = {k: set(v) for k, v in sets.items() if len(set(v)) >= min_size}
    for a, b in combinations(sorted(items), 2):
        inter = len(items[a] & items[b])
        j = inter / len(items[a] | items[b])
        if j >= threshold:
            out[(a, b)] = j
    return out


def test_jaccard_pairs_exact_on_made_up_sets(spark):
    # Made-up move sets: identical copies, near copies, a small set and an unrelated one.
    base = list(range(1, 21))
    sets = {
        1: base, 2: base, 3: base,            # identical
        4: base[:-1] + [99],                  # 19/21 similar to base
        5: base[:-2],                         # 18/20 = 0.9 exactly
        6: base[:-3],                         # 17/20 = 0.85
        7: [1, 2, 3],                         # below the minimum size
        8: list(range(100, 130)),             # unrelated
        9: base + [200, 201],                 # 20/22
    }
    df = spark.createDataFrame([(k, v) for k, v in sets.items()], "id long, items array<long>")
    got = {(r["id_a"], r["id_b"]): r["jaccard"] for r in jaccard_pairs(df, "id", "items", 0.9, 5).collect()}
    want = _brute_pairs(sets, 0.9, 5)
    assert set(got) == set(want)
    for k, v in want.items():
        assert math.isclose(got[k], v)


def test_near_duplicates_match_brute_force(spark, lake):
    got = {(r[0], r[1]) for r in approximate.moveset_near_duplicates(spark, lake).collect()}
    rows = catalogue.move_sets(catalogue.current_creatures(spark, lake)).collect()
    want = _brute_pairs({r["id"]: r["items"] for r in rows}, 0.9, 5)
    assert got == set(want)


def test_sample_by_type_bounds_and_seed(spark, lake):
    units = catalogue.primary_types(catalogue.current_creatures(spark, lake)).select("id", "primary_type").distinct()
    n = Counter(r["primary_type"] for r in units.collect())
    first = approximate.sample_by_type(spark, lake).collect()
    again = approximate.sample_by_type(spark, lake).collect()
    assert sorted(first) == sorted(again)
    s = Counter(r["primary_type"] for r in first)
    for stratum, size in n.items():
        assert abs(s.get(stratum, 0) - 0.1 * size) <= 3 * math.sqrt(0.09 * size) + 1
    assert {tuple(r) for r in first} <= {tuple(r) for r in units.collect()}


def test_stratified_sample_hot_stratum(spark):
    # A stratum holding a third of the units, a null stratum and tiny strata.
    rows = [(i, "hot") for i in range(3000)] + [(i, f"s{i % 30}") for i in range(3000, 9000)] + [(i, None) for i in range(9000, 9100)]
    units = spark.createDataFrame(rows, "id long, primary_type string")
    got = Counter(r["primary_type"] for r in stratified_sample(units, "primary_type", 0.1, seed=3).collect())
    want = Counter(r[1] for r in rows)
    for stratum, size in want.items():
        assert abs(got.get(stratum, 0) - 0.1 * size) <= 3 * math.sqrt(0.09 * size) + 1


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    lo, hi = math.floor(n * (q - 0.01)), math.ceil(n * (q + 0.01))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(max(lo, 1) <= r <= max(hi, 1) for r in ranks)


def test_stat_quantiles_rank_bounds(spark, lake):
    vals = catalogue.stat_values(catalogue.current_creatures(spark, lake)).collect()
    by = {}
    for r in vals:
        by.setdefault(r["stat_name"], []).append(r["base_stat"])
    for r in catalogue.approx_stat_quantiles(spark, lake).collect():
        assert r["n"] == len(by[r["stat_name"]])
        for q, col in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]:
            assert _rank_ok(by[r["stat_name"]], q, r[col])


def test_latency_percentiles_rank_bounds(spark, lake):
    _, rows = duckdb_rows("SELECT DISTINCT response_id, kind, status, elapsed_ms FROM api_responses WHERE elapsed_ms IS NOT NULL", lake)
    by = {}
    for _, kind, status, ms in rows:
        by.setdefault((kind, status), []).append(ms)
    got = fetches.fetch_latency_percentiles(spark, lake).collect()
    assert {(r["kind"], r["status"]) for r in got} == set(by)
    for r in got:
        vals = by[(r["kind"], r["status"])]
        assert r["n"] == len(vals)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _rank_ok(vals, q, r[col])
