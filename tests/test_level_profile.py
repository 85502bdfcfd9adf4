"""Level-requirement profile per chain depth and trigger, checked against a plain walk of the chain trees."""

import math
import re

from nestlake.plans import evolution
from nestlake.sources.tables import read_table


def link_id(url):
    if url is None:
        return None
    parts = url.split("/")
    if len(parts) < 2 or not re.fullmatch(r"-?[0-9]+", parts[-2]):
        return None
    value = int(parts[-2])
    return value if -(2**63) <= value < 2**63 else None


def species(node):
    return link_id(node["species"]["url"]) if node is not None and node["species"] is not None else None


def walk(rows):
    sets = set()
    for row in rows:
        root = row["chain"]
        if root is None:
            continue
        for child in root["evolves_to"] or []:
            frontier = [(2, root, child)]
            for grandchild in (child["evolves_to"] or []) if child is not None else []:
                frontier.append((3, child, grandchild))
            for depth, parent, node in frontier:
                if node is None:
                    continue
                for d in node["evolution_details"] or [None]:
                    sets.add((row["id"], depth, species(parent), species(node), d))
    return sets


def quantile(values, p):
    values = sorted(values)
    return values[max(math.ceil(p * len(values)), 1) - 1]


def brute_force(rows):
    sets = walk(rows)
    parent_min = {}
    for chain, depth, _, sid, d in sets:
        level = d["min_level"] if d is not None else None
        if depth == 2 and level is not None:
            key = (chain, sid)
            parent_min[key] = min(level, parent_min.get(key, level))
    groups = {}
    for chain, depth, psid, sid, d in sets:
        trig = d["trigger"] if d is not None else None
        key = (depth, link_id(trig["url"]) if trig is not None else None, trig["name"] if trig is not None else None)
        groups.setdefault(key, []).append((d["min_level"] if d is not None else None, parent_min.get((chain, psid)), depth))
    out = {}
    for key, items in groups.items():
        levels = [lv for lv, _, _ in items if lv is not None]
        not_rising = sum(1 for lv, pm, depth in items if depth == 3 and lv is not None and pm is not None and lv <= pm)
        out[key] = (
            len(items), len(levels), min(levels, default=None),
            quantile(levels, 0.25) if levels else None, quantile(levels, 0.5) if levels else None,
            quantile(levels, 0.75) if levels else None, max(levels, default=None), not_rising,
        )
    return out


def test_level_profile_matches_tree_walk(spark, lake):
    raw = read_table(spark, lake, "chain_raw")
    want = brute_force(raw.select("id", "chain").collect())
    got = {
        (r["depth"], r["trigger_id"], r["trigger_name"]): (
            r["n_sets"], r["n_with_level"], r["min_level_min"], r["min_level_p25"], r["min_level_median"],
            r["min_level_p75"], r["min_level_max"], r["n_not_above_parent"],
        )
        for r in evolution.evolution_level_profile(spark, lake).collect()
    }
    assert got == want
    assert any(v[7] > 0 for v in want.values()) or lake.endswith("odd")
