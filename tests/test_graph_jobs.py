"""Type-graph and evolution jobs against expected-result SQL and brute-force checks."""

import duckdb
import numpy as np
import pytest

from nestlake.plans import evolution, typegraph
from nestlake.plans.sql import load_sql
from tests.compare import assert_same, duckdb_rows

JOBS = {
    "type_reachability": typegraph.type_reachability,
    "type_cycles": typegraph.type_cycles,
    "type_effectiveness_matrix": typegraph.type_effectiveness_matrix,
    "advantage_matchups": typegraph.advantage_matchups,
    "evolution_edges": evolution.evolution_edges,
    "evolution_closure": evolution.evolution_closure,
    "chain_shape": evolution.chain_shape,
    "evolution_trigger_usage": evolution.evolution_trigger_usage,
    "evolution_level_profile": evolution.evolution_level_profile,
    "stat_gain_all_depths": evolution.stat_gain_all_depths,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_graph_job_matches_sql(spark, lake, name):
    assert_same(JOBS[name](spark, lake), load_sql(name), lake)


def test_pagerank_matches_power_iteration(spark, lake):
    got = {r["type_id"]: r["rank"] for r in typegraph.type_pagerank(spark, lake).collect()}
    _, ids = duckdb_rows("SELECT DISTINCT id FROM type_raw ORDER BY id", lake)
    _, edges = duckdb_rows(load_sql("type_reachability").replace(
        "SELECT src AS source_id, dst AS target_id, min(hops)::INTEGER AS hops FROM p GROUP BY ALL",
        "SELECT src, dst FROM e"), lake)
    ids = [i[0] for i in ids]
    pos = {v: k for k, v in enumerate(ids)}
    n = len(ids)
    adj = np.zeros((n, n))
    for a, b in edges:
        if a in pos and b in pos:
            adj[pos[a], pos[b]] = 1.0
    out = adj.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        share = np.divide(r, out, out=np.zeros(n), where=out > 0)
        r = 0.15 / n + 0.85 * (share @ adj + dangling / n)
    assert set(got) == set(ids)
    for v in ids:
        assert abs(got[v] - r[pos[v]]) <= 1e-6 * r[pos[v]]
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_species_components_match_union_find(spark, lake):
    got = {r["vertex_id"]: (r["component"], r["size"]) for r in evolution.species_components(spark, lake).collect()}
    con_sql = load_sql("evolution_closure").split("e AS (")[0] + "x AS (SELECT 1) " \
        "SELECT parent_species_id, child_species_id FROM er WHERE parent_species_id IS NOT NULL AND child_species_id IS NOT NULL"
    _, evo = duckdb_rows(con_sql.replace("WITH RECURSIVE", "WITH"), lake)
    _, spec = duckdb_rows(
        "SELECT id, TRY_CAST(CASE WHEN regexp_full_match(string_split(species.url, '/')[-2], '-?[0-9]+') "
        "THEN string_split(species.url, '/')[-2] END AS BIGINT) AS s FROM creature_raw", lake)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in list(evo) + [(a, b) for a, b in spec if b is not None]:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    want = {v: (min(vs), len(vs)) for vs in groups.values() for v in vs}
    assert got == want
