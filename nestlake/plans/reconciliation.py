"""The lake against what was fetched: documents that differ, and fields that the schemas don't have."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestlake.operators.versions import latest_projection
from nestlake.plans.fetches import log_lines
from nestlake.schemas import DOC_SCHEMAS, RAW_TABLES
from nestlake.session import fresh_dir, ship_with_tasks
from nestlake.sources.fetch_log import valid_lines
from nestlake.sources.tables import read_table, write_and_read

#: Stands in a path for the elements of an array.
ELEMENT = "[]"
#: Names of the types that JSON values have.
TYPES = {"bigint": T.LongType(), "double": T.DoubleType(), "boolean": T.BooleanType(), "string": T.StringType()}


def _digests(columns: list[str]) -> Column:
    """A digest of each column's whole value; values are equal exactly when their digests are."""
    return F.array(*(F.sha2(F.to_json(F.struct(F.col(c).alias("v")), {"ignoreNullFields": "false"}), 256) for c in columns))


def compare_documents(newest: DataFrame, raw: DataFrame) -> DataFrame:
    """``(resource_id, fetched_at, state, changed_fields)``: each newest document against its current raw rows.

    ``newest`` has the parsed documents with ``resource_id`` and ``fetched_at``.  Rows
    meet as digests of their fields, and only one of equal rows does.
    """
    fields = sorted(c for c in raw.columns if c != "dtinsert")
    current = latest_projection(raw, ["id", *(c for c in fields if c != "id")]).select("id", _digests(fields).alias("current")).distinct()
    found = newest.select("resource_id", "fetched_at", _digests(fields).alias("newest"))
    met = found.join(current, F.col("resource_id") == F.col("id"), "left")
    compared = met.groupBy("resource_id", "fetched_at").agg(
        F.count("id").alias("n"), F.max(F.coalesce(F.col("newest") == F.col("current"), F.lit(False))).alias("same"),
        *(F.max(F.col("newest")[i] == F.col("current")[i]).alias(f"same_{i}") for i in range(len(fields))),
    )
    state = F.when(F.col("n") == 0, "missing").when(F.col("same"), "same").otherwise("changed")
    changed = F.filter(F.array(*(F.when(~F.col(f"same_{i}"), F.lit(c)) for i, c in enumerate(fields))), lambda x: x.isNotNull())
    return compared.select(
        "resource_id", "fetched_at", state.alias("state"), F.when(state == "changed", changed).otherwise(F.array().cast("array<string>")).alias("changed_fields")
    )


def lake_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Whether each resource's newest fetched document is the current one in the lake, changed, or missing."""
    valid = valid_lines(log_lines(spark, root))
    newest = valid.groupBy("kind", "resource_id").agg(
        F.max_by(F.struct("fetched_at", "body"), F.struct("fetched_at", "response_id")).alias("last")
    )
    newest = write_and_read(newest.select("kind", "resource_id", "last.*"), fresh_dir(spark, "newest"))
    parts = []
    for kind, table in RAW_TABLES.items():
        doc = F.from_json("body", DOC_SCHEMAS[kind], {"mode": "PERMISSIVE"}).alias("doc")
        documents = newest.where(F.col("kind") == kind).select("resource_id", "fetched_at", doc).select("resource_id", "fetched_at", "doc.*")
        parts.append(compare_documents(documents, read_table(spark, root, table)).select(F.lit(kind).alias("kind"), "*"))
    return reduce(DataFrame.unionByName, parts)


def _json_type(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int) and -(2**63) <= value < 2**63:
        return "bigint"
    if isinstance(value, (int, float)):
        return "double"
    return {str: "string", dict: "struct", list: "array"}[type(value)]


def paths_of(document: dict) -> dict[tuple[str, ...], set[str]]:
    """The types of the values at every path of a document; a path with nothing but nulls has none."""
    found: dict[tuple[str, ...], set[str]] = {}
    left = [((name,), value) for name, value in document.items()]
    while left:
        path, value = left.pop()
        kinds = found.setdefault(path, set())
        if value is not None:
            kinds.add(_json_type(value))
        if isinstance(value, dict):
            left += [((*path, name), x) for name, x in value.items()]
        elif isinstance(value, list):
            left += [((*path, ELEMENT), x) for x in value]
    return found


def landed_paths(lines: DataFrame) -> DataFrame:
    """``(kind, steps, types, n_bodies)`` for every path of the bodies of each kind.

    ``types`` are those of its values, and ``n_bodies`` counts the bodies that have a value there.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows: dict[tuple, int] = {}
            for kind, body in zip(batch["kind"], batch["body"]):
                for path, kinds in paths_of(json.loads(body)).items():
                    key = kind, path, tuple(sorted(kinds))
                    rows[key] = rows.get(key, 0) + 1
            yield pd.DataFrame([(k, list(p), list(t), n) for (k, p, t), n in rows.items()], columns=["kind", "steps", "types", "n"])

    found = lines.select("kind", "body").mapInPandas(run, "kind string, steps array<string>, types array<string>, n long")
    # Few different sets of types occur at a path, so those are what is gathered.
    counted = found.groupBy("kind", "steps", "types").agg(F.sum("n").alias("n"))
    return counted.groupBy("kind", "steps").agg(
        F.array_distinct(F.flatten(F.collect_list("types"))).alias("types"),
        F.coalesce(F.sum(F.when(F.size("types") > 0, F.col("n"))), F.lit(0).cast("long")).alias("n_bodies"),
    )


def merged_type(types: list[str]) -> str | None:
    """One type for values of several: numbers become double, any other mixture text."""
    kinds = set(types)
    if len(kinds) <= 1:
        return next(iter(kinds), None)
    return "double" if kinds == {"bigint", "double"} else "string"


def build_schema(types: dict[tuple[str, ...], str | None], at: tuple[str, ...] = ()) -> T.StructType:
    """The schema that reads documents whose paths have the given types; a path without a value reads as text."""

    def type_at(path: tuple[str, ...]) -> T.DataType:
        kind = types.get(path)
        if kind == "struct":
            return build_schema(types, path)
        if kind == "array":
            return T.ArrayType(type_at((*path, ELEMENT)))
        return TYPES[kind or "string"]

    names = sorted(path[-1] for path in types if path[:-1] == at and path[-1] != ELEMENT)
    # A document's object may be empty, but a Parquet struct needs a field: it is read as text.
    return T.StructType([T.StructField(name, _or_text(type_at((*at, name)))) for name in names])


def _or_text(kind: T.DataType) -> T.DataType:
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_or_text(kind.elementType))
    return T.StringType() if isinstance(kind, T.StructType) and not kind.fields else kind


def declared_paths(schema: T.DataType, at: tuple[str, ...] = ()) -> dict[tuple[str, ...], str]:
    """The type of every path of a declared schema, in the names used for inferred ones."""
    if isinstance(schema, T.StructType):
        inner = {(*at, f.name): f.dataType for f in schema.fields}
    elif isinstance(schema, T.ArrayType):
        inner = {(*at, ELEMENT): schema.elementType}
    else:
        return {}
    out = {}
    for path, kind in inner.items():
        out[path] = {T.StructType: "struct", T.ArrayType: "array"}.get(type(kind)) or kind.simpleString()
        out |= declared_paths(kind, path)
    return out


def infer_landed_schemas(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Infer the nested schema of each kind's landed documents and compare it with the declared one.

    One row for each path of either.  The inferred schemas are saved to
    ``out_dir`` as a table ``(kind, schema)`` of JSON that
    ``StructType.fromJson`` reads; documents can be read with them.
    Only the different paths reach the driver, as the schemas themselves do.
    """
    found = {kind: {} for kind in DOC_SCHEMAS}
    for row in landed_paths(valid_lines(log_lines(spark, root))).collect():
        found.setdefault(row.kind, {})[tuple(row.steps)] = merged_type(row.types), row.n_bodies
    schemas = [(kind, build_schema({path: t for path, (t, _) in paths.items()}).json()) for kind, paths in found.items()]
    write_and_read(spark.createDataFrame(schemas, "kind string, schema string"), f"{out_dir or fresh_dir(spark, 'inferred')}/schemas")
    rows = []
    for kind, paths in found.items():
        declared = declared_paths(DOC_SCHEMAS[kind]) if kind in DOC_SCHEMAS else {}
        for path in paths.keys() | declared.keys():
            inferred, n = paths.get(path, (None, 0))
            stated = declared.get(path)
            state = "undeclared" if stated is None else "unseen" if not n else "same" if inferred == stated else "different"
            rows.append((kind, ".".join(path).replace(f".{ELEMENT}", ELEMENT), inferred, stated, n, state))
    return spark.createDataFrame(rows, "kind string, path string, inferred_type string, declared_type string, n_bodies long, state string")


ship_with_tasks(__name__)
