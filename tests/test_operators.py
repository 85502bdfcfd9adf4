"""Operators on small made-up inputs with odd rows, against brute force."""

import datetime as dt
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from nestlake.operators.linkscan import link_occurrences
from nestlake.operators.pairs import cooccurrence_counts
from nestlake.operators.versions import latest_rows, rows_as_of, upsert_latest
from nestlake.schemas import CREATURE_DOC


def test_cooccurrence_with_hot_basket_and_strings(spark):
    # Made-up baskets: one basket holds every item, several are empty or single.
    baskets = [(1, [f"i{j:03d}" for j in range(300)]), (2, []), (3, ["i001"]), (4, ["i001", "i002", "i299"])]
    baskets += [(10 + b, [f"i{(b * 7 + k) % 50:03d}" for k in range(6)]) for b in range(200)]
    baskets = [(k, sorted(set(v))) for k, v in baskets]
    df = spark.createDataFrame(baskets, "k long, items array<string>").repartition(5)
    got = {(r["item_a"], r["item_b"]): r["n"] for r in cooccurrence_counts(df).collect()}
    want = Counter(p for _, items in baskets for p in combinations(items, 2))
    assert got == dict(want)


def test_cooccurrence_integer_items(spark):
    baskets = [(1, [3, 1, 2]), (2, [1, 2]), (3, [2, 3]), (4, None), (5, [7])]
    df = spark.createDataFrame([(k, sorted(v) if v else v) for k, v in baskets], "k long, items array<long>")
    got = {(r["item_a"], r["item_b"]): r["n"] for r in cooccurrence_counts(df).collect()}
    assert got == {(1, 2): 2, (1, 3): 1, (2, 3): 2}


def _docs(spark, rows):
    return spark.createDataFrame(rows, "id long, v string, dtinsert timestamp")


def test_latest_rows_and_as_of(spark):
    t = [dt.datetime(2026, 1, d) for d in range(1, 6)]
    # Made-up versions: id 1 has two differing rows at its latest stamp and an exact repeat.
    rows = [(1, "a", t[0]), (1, "b", t[2]), (1, "c", t[2]), (1, "c", t[2]), (2, "x", t[1]), (3, None, t[4])]
    df = _docs(spark, rows)
    assert sorted(map(tuple, latest_rows(df).collect())) == [(1, "b", t[2]), (1, "c", t[2]), (2, "x", t[1]), (3, None, t[4])]
    assert sorted(map(tuple, rows_as_of(df, t[1]).collect())) == [(1, "a", t[0]), (2, "x", t[1])]


def test_upsert_prefers_newest_then_incoming(spark):
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    current = _docs(spark, [(1, "old", t1), (1, "old", t1), (2, "keep", t2), (3, "tie-raw", t2)])
    incoming = spark.createDataFrame(
        [(1, "new", t2, 5), (3, "tie-landed", t2, 6), (4, "inserted", t1, 7), (4, "inserted-later", t2, 8)],
        "id long, v string, dtinsert timestamp, rid long",
    )
    got = sorted(map(tuple, upsert_latest(current, incoming, tiebreak="rid").collect()))
    assert got == [(1, "new", t2), (2, "keep", t2), (3, "tie-landed", t2), (4, "inserted-later", t2)]


def test_upsert_looks_rows_up_and_keeps_one_of_a_tie(spark):
    """Whole rows are neither sorted nor merged to find the newest; null keys and null stamps count as values."""
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    current = _docs(spark, [(1, "a", t2), (1, "a", t2), (1, "b", t1), (2, "c", None), (None, "d", t1), (None, "e", t2), (3, "f", t2)])
    merged = upsert_latest(current, _docs(spark, [(3, "g", t1), (None, "h", t2)]))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert sorted(map(tuple, merged.collect()), key=str) == [(1, "a", t2), (2, "c", None), (3, "f", t2), (None, "h", t2)]


def test_link_scan_finds_every_link_with_nulls(spark):
    def link(n):
        return {"name": f"n{n}", "url": f"https://api.example.invalid/v2/move/{n}/"}

    doc = {f.name: None for f in CREATURE_DOC.fields}
    doc.update({
        "id": 1, "species": link(1),
        "moves": [None, {"move": link(2), "version_group_details": None},
                  {"move": None, "version_group_details": [None, {"move_learn_method": link(3), "version_group": None}]}],
        "forms": [link(4), None],
        "past_types": [{"generation": None, "types": [{"slot": 1, "type": link(5)}, None]}],
    })

    def conv(dtype, value):
        from pyspark.sql.types import ArrayType, StructType

        if value is None:
            return None
        if isinstance(dtype, StructType):
            return tuple(conv(f.dataType, value.get(f.name)) for f in dtype.fields)
        if isinstance(dtype, ArrayType):
            return [conv(dtype.elementType, v) for v in value]
        return value

    df = spark.createDataFrame([conv(CREATURE_DOC, doc)], CREATURE_DOC)
    got = sorted((r["path"], r["name"]) for r in link_occurrences(df).collect())
    assert got == [
        ("forms[]", "n4"), ("moves[].move", "n2"), ("moves[].version_group_details[].move_learn_method", "n3"),
        ("past_types[].types[].type", "n5"), ("species", "n1"),
    ]
    assert link_occurrences(df.where(F.lit(False))).count() == 0
