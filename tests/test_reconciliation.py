"""Fetched documents against the lake and against the declared schemas, by plain passes over parsed bodies."""

import json

from pyspark.sql.types import ArrayType, StructType

from nestlake.plans import reconciliation
from nestlake.plans.fetches import log_lines
from nestlake.schemas import DOC_SCHEMAS, RAW_TABLES
from nestlake.sources.fetch_log import valid_lines
from nestlake.sources.tables import read_table


def as_declared(value, kind):
    if value is None:
        return None
    if isinstance(kind, StructType):
        return {f.name: as_declared(value.get(f.name), f.dataType) for f in kind.fields}
    if isinstance(kind, ArrayType):
        return [as_declared(x, kind.elementType) for x in value]
    return value


def test_newest_documents_against_the_lake(spark, lake):
    newest = {}
    for r in valid_lines(log_lines(spark, lake)).collect():
        key = r.kind, r.resource_id
        newest[key] = max(newest.get(key, (r.fetched_at, r.response_id, r.body)), (r.fetched_at, r.response_id, r.body))
    current = {}
    for kind, table in RAW_TABLES.items():
        for r in read_table(spark, lake, table).collect():
            row = r.asDict(recursive=True)
            current.setdefault((kind, r.id), {}).setdefault(row.pop("dtinsert"), []).append(row)
    want = []
    for (kind, i), (at, _, body) in newest.items():
        doc, stamps = as_declared(json.loads(body), DOC_SCHEMAS[kind]), current.get((kind, i))
        rows = stamps[max(stamps)] if stamps else []
        state = "missing" if not rows else "same" if doc in rows else "changed"
        fields = sorted(f for f in doc if not any(r[f] == doc[f] for r in rows)) if state == "changed" else []
        want.append((kind, i, at, state, fields))
    assert sorted(map(tuple, reconciliation.lake_reconciliation(spark, lake).collect())) == sorted(want)


def test_inferred_schemas(spark, lake, tmp_path):
    lines = valid_lines(log_lines(spark, lake)).collect()
    rows = {(r.kind, r.path): r for r in reconciliation.infer_landed_schemas(spark, lake, out_dir=str(tmp_path)).collect()}

    def walk(value, path, seen):
        seen.setdefault(path, []).append(value)
        for name, x in value.items() if isinstance(value, dict) else []:
            walk(x, f"{path}.{name}" if path else name, seen)
        for x in value if isinstance(value, list) else []:
            walk(x, path + "[]", seen)

    counts, values = {}, {}
    for r in lines:
        seen = {}
        walk(json.loads(r.body), "", seen)
        for path, found in seen.items():
            if path:
                counts[r.kind, path] = counts.get((r.kind, path), 0) + any(x is not None for x in found)
                values.setdefault((r.kind, path), set()).update(type(x) for x in found if x is not None)
    assert {k: r.n_bodies for k, r in rows.items() if k in counts} == counts
    assert all(r.n_bodies == 0 and r.state == "unseen" for k, r in rows.items() if k not in counts)
    names = {int: "bigint", float: "double", str: "string", bool: "boolean", dict: "struct", list: "array"}
    assert all(rows[k].inferred_type == names[next(iter(v))] for k, v in values.items() if len(v) == 1)
    assert rows["creature", "moves[].move.name"].state == "same"
    # The saved schemas read all documents without loss of a declared value.
    for kind, text in spark.read.parquet(f"{tmp_path}/schemas").collect():
        schema = StructType.fromJson(json.loads(text))
        bodies = spark.createDataFrame([(r.body,) for r in lines if r.kind == kind], "body string")
        assert bodies.selectExpr(f"from_json(body, '{schema.simpleString()}', map('mode', 'FAILFAST')) as d").where("d.id is null").count() == 0


def test_types_of_mixed_values():
    # Made up for the test: numbers of both kinds, a mixture, an empty object, and nothing but nulls.
    documents = [{"a": 1, "b": [1, 2.0], "c": {"d": None}, "e": 2**70, "f": {}, "g": [{"h": True}]}, {"a": "x", "b": None, "c": {"d": [None]}, "e": 1}]
    types = {}
    for doc in documents:
        for path, kinds in reconciliation.paths_of(doc).items():
            types.setdefault(path, set()).update(kinds)
    merged = {path: reconciliation.merged_type(list(kinds)) for path, kinds in types.items()}
    assert merged["a",] == "string" and merged["b", "[]"] == merged["e",] == "double" and merged["c", "d", "[]"] is None
    schema = reconciliation.build_schema(merged).simpleString()
    assert schema == "struct<a:string,b:array<double>,c:struct<d:array<string>>,e:double,f:string,g:array<struct<h:boolean>>>"
