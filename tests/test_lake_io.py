"""Writing jobs: ingest, upsert, compaction, validation outputs and the full refresh."""

import glob
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from nestlake.plans import fetches, quality, refresh, staging
from nestlake.schemas import DOC_SCHEMAS
from nestlake.sources.fetch_log import UnresolvedFetchError, assert_no_unresolved, classified
from nestlake.sources.tables import commit_parts, read_table, write_part
from tests.compare import duckdb_rows


def _valid_bodies(root, kind):
    _, rows = duckdb_rows(
        f"SELECT DISTINCT response_id, body, resource_id FROM api_responses WHERE status = 200 AND kind = '{kind}'", root
    )
    out = []
    for _, body, rid in rows:
        try:
            doc = json.loads(body)
        except (TypeError, ValueError):
            continue
        if isinstance(doc, dict) and type(doc.get("id")) is int and doc["id"] == rid:
            out.append(doc)
    return out


def _as_declared(value, dtype):
    """A parsed JSON value with exactly the fields of its declared type; missing ones are null."""
    if value is None:
        return None
    if isinstance(dtype, StructType):
        return {f.name: _as_declared(value.get(f.name), f.dataType) for f in dtype.fields}
    if isinstance(dtype, ArrayType):
        return [_as_declared(v, dtype.elementType) for v in value]
    return value


def test_ingest_reads_declared_schema(spark, lake):
    got = fetches.ingest_raw_creatures(spark, lake)
    docs = _valid_bodies(lake, "creature")
    want = sorted((d["id"], d.get("name"), d.get("height"), len(d["moves"]) if d.get("moves") is not None else None) for d in docs)
    rows = got.select("id", "name", "height", F.size("moves").alias("m"), F.col("moves").isNull().alias("mn"), "dtinsert").collect()
    have = sorted((r["id"], r["name"], r["height"], None if r["mn"] else r["m"]) for r in rows)
    assert have == want
    assert {r["dtinsert"] for r in rows} <= {r["dtinsert"] for r in rows[:1]}
    assert got.columns == read_table(spark, lake, "creature_raw").columns


def test_upsert_keeps_newest_per_id_and_is_idempotent(spark, lake):
    out_a = fetches.upsert_creature_raw(spark, lake)
    out_b = fetches.upsert_creature_raw(spark, lake)
    a = out_a.collect()
    assert len(a) == out_a.select("id").distinct().count()
    raw = read_table(spark, lake, "creature_raw").groupBy("id").agg(F.max("dtinsert").alias("m")).collect()
    landed = {}
    for d in _valid_bodies(lake, "creature"):
        landed[d["id"]] = True
    ids = {r["id"] for r in raw} | set(landed)
    assert {r["id"] for r in a} == ids
    newest_raw = {r["id"]: r["m"] for r in raw}
    for r in a:
        if r["id"] in newest_raw and r["id"] not in landed:
            assert r["dtinsert"] == newest_raw[r["id"]]
        elif r["id"] in newest_raw:
            assert r["dtinsert"] >= newest_raw[r["id"]]
    assert sorted(map(repr, a)) == sorted(map(repr, out_b.collect()))


def test_compaction_bounds_files_and_keeps_rows(spark, sf001):
    out = tempfile.mkdtemp(prefix="compact-test-")
    got = refresh.compact_staging_table(spark, sf001, max_files=3, out_dir=out)
    assert 1 <= len(got.inputFiles()) <= 3
    want = staging.staging_from_lake(spark, sf001, "stg_moves")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_staging_job_writes_at_most_four_files(spark, sf001):
    out = tempfile.mkdtemp(prefix="staging-test-")
    df = staging.build_staging_table(spark, sf001, "stg_stats", out_dir=out)
    assert 1 <= len(glob.glob(os.path.join(out, "stg_stats", "*.parquet"))) <= 4
    assert df.count() == staging.staging_from_lake(spark, sf001, "stg_stats").count()


def test_validation_passes_clean_rows_on(spark, lake):
    out = tempfile.mkdtemp(prefix="validation-test-")
    report = quality.entity_validation_report(spark, lake, out_dir=out)
    clean = spark.read.parquet(f"{out}/creature_clean.parquet")
    raw = read_table(spark, lake, "creature_raw")
    checked = quality.with_violations(raw)
    assert clean.count() == checked.where(F.size("violations") == 0).count()
    assert quality.validation_report(quality.with_violations(clean)).count() == 0
    assert report.agg(F.sum("n_rows")).first()[0] == checked.select(F.explode("violations")).count()


def test_refresh_adds_new_documents_once(spark, sf001):
    lake_dir = tempfile.mkdtemp(prefix="refresh-test-")
    first = {r["table_name"]: r for r in refresh.refresh_lake(spark, sf001, lake_dir=lake_dir).collect()}
    assert len(first) == 4 + len(staging.STAGING_SPECS)
    kinds = {"creature_raw": "creature", "type_raw": "type", "trigger_raw": "evolution-trigger", "chain_raw": "evolution-chain"}
    for table, kind in kinds.items():
        assert first[table]["n_added"] == len(_valid_bodies(sf001, kind))
        assert first[table]["n_rows"] == read_table(spark, sf001, table).count() + first[table]["n_added"]
    raw = read_table(spark, f"{lake_dir}/raw", "creature_raw")
    assert first["stg_entity"]["n_rows"] == staging.staging_frame(raw, "stg_entity").count()
    assert first["stg_entity"]["n_added"] is None

    # A landed document of a known id is the current one.
    landed = {d["id"] for d in _valid_bodies(sf001, "creature")}
    latest = raw.groupBy("id").agg(F.max("dtinsert").alias("stamp")).collect()
    run_stamp = max(r["stamp"] for r in latest)
    assert {r["id"] for r in latest if r["stamp"] == run_stamp} == landed

    again = {r["table_name"]: r for r in refresh.refresh_lake(spark, sf001, lake_dir=lake_dir).collect()}
    assert {t: r["n_rows"] for t, r in again.items()} == {t: r["n_rows"] for t, r in first.items()}
    assert all(again[table]["n_added"] == 0 for table in kinds)


def test_a_stopped_write_leaves_whole_tables(spark, sf001, tmp_path, monkeypatch):
    folder = str(tmp_path / "lake")
    refresh.refresh_lake(spark, sf001, lake_dir=folder).collect()

    def table(kind, name):
        return sorted(map(repr, read_table(spark, f"{folder}/{kind}", name).collect()))

    types, triggers, moves = table("raw", "type_raw"), table("raw", "trigger_raw"), read_table(spark, f"{folder}/staging", "stg_moves").count()
    # More documents arrive, here as if their responses had not landed yet, and each job is stopped before its commit.
    part = write_part(spark.createDataFrame([], "response_id long"), f"{folder}/raw", refresh.LANDED)
    commit_parts(spark, f"{folder}/raw", {refresh.LANDED: [part]})

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        stopped.setattr(refresh, "commit_parts", stop)
        for job in (
            lambda: refresh.refresh_lake(spark, sf001, lake_dir=folder),
            lambda: refresh.compact_table(spark, f"{folder}/staging", "stg_moves", 2),
            lambda: refresh.prune_raw_history(spark, f"{folder}/raw", out_dir=f"{folder}/raw"),
        ):
            with pytest.raises(KeyboardInterrupt):
                job()
    assert table("raw", "type_raw") == types and table("raw", "trigger_raw") == triggers
    assert read_table(spark, f"{folder}/staging", "stg_moves").count() == moves
    # The stopped refresh counts for nothing: the next one adds its documents, once.
    added = {r.table_name: r.n_added for r in refresh.refresh_lake(spark, sf001, lake_dir=folder).collect()}
    assert added["type_raw"] == len(_valid_bodies(sf001, "type"))
    assert len(table("raw", "type_raw")) == len(types) + added["type_raw"]


def test_pruning_keeps_every_change(spark, lake, tmp_path):
    out = str(tmp_path / "pruned")
    report = refresh.prune_raw_history(spark, lake, out_dir=out).collect()
    want = []
    for name in refresh.RAW_TABLES.values():
        loads, kept_rows = {}, []
        for r in read_table(spark, lake, name).collect():
            row = r.asDict()
            loads.setdefault((row["id"], row.pop("dtinsert")), []).append(repr(sorted(row.items())))
        last = {}
        for (i, stamp), rows in sorted(loads.items()):
            if i in last and last[i][0] == set(rows):
                last[i][1][4] += len(rows)
                continue
            last[i] = set(rows), [name, i, stamp, len(set(rows)), len(rows) - len(set(rows))]
            want.append(last[i][1])
            kept_rows += [(i, stamp, x) for x in set(rows)]
        found = [r.asDict() for r in read_table(spark, out, name).collect()]
        assert sorted((r["id"], r.pop("dtinsert"), repr(sorted(r.items()))) for r in found) == sorted(kept_rows)
    assert sorted(map(tuple, report)) == sorted(map(tuple, want))
    assert {r.n_dropped for r in refresh.prune_raw_history(spark, out, out_dir=out).collect()} == {0}


def test_rows_of_loads_are_looked_up_without_sorting(spark):
    raw = spark.createDataFrame([(1, "a", 10), (1, "a", 10), (1, "b", 10), (1, "a", 20), (2, "c", 10)], "id long, v string, dtinsert long")
    found = refresh.rows_of_loads(raw, spark.createDataFrame([(1, 10), (2, 20)], "id long, dtinsert long"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
    assert sorted((r.id, r.v, r.dtinsert) for r in found.collect()) == [(1, "a", 10), (1, "b", 10)]


def test_landing_fails_on_unresolved_last_attempt(spark):
    # Made-up log: resource 2's last attempt is a 503, so nothing may be landed.
    rows = [
        (1, "creature", 1, "https://api.example.invalid/v2/creature/1/", 200, "2026-06-01 00:00:00", '{"id": 1}'),
        (2, "creature", 2, "https://api.example.invalid/v2/creature/2/", 200, "2026-06-01 00:00:00", '{"id": 2}'),
        (3, "creature", 2, "https://api.example.invalid/v2/creature/2/", 503, "2026-06-01 01:00:00", "<html/>"),
    ]
    df = spark.createDataFrame(rows, "response_id long, kind string, resource_id long, url string, status int, fetched_at string, body string")
    log = df.withColumn("fetched_at", F.to_timestamp("fetched_at")).withColumn("landed_at", F.col("fetched_at")).withColumn(
        "elapsed_ms", F.lit(5)
    )
    with pytest.raises(UnresolvedFetchError, match="503 https://api.example.invalid/v2/creature/2/"):
        assert_no_unresolved(classified(log))


def test_body_checks_on_made_up_bodies(spark):
    # Made-up bodies covering each quarantine reason and a few valid shapes.
    from nestlake.sources.fetch_log import body_problem

    cases = {
        None: "empty", "   \n": "empty", "{'id': 1}": "not_json", '{"id": 1} x': "not_json", "[1]": "not_json",
        '{"id": NaN}': "not_json", '{"ID": 1}': "no_id", '{"id": "1"}': "bad_id", '{"id": 1.0}': "bad_id",
        '{"id": true}': "bad_id", '{"id": 2}': "id_mismatch", '{"id": 1}  \n': None, ' {"id": 1, "x": [1, {"y": null}]}': None,
    }
    for body, reason in cases.items():
        assert body_problem(body, 1) == reason, body


def test_questions_read_written_staging_tables(spark, sf001):
    from nestlake.plans import questions

    lake_dir = tempfile.mkdtemp(prefix="refresh-q-test-")
    refresh.refresh_lake(spark, sf001, lake_dir=lake_dir).collect()
    raw_lake = f"{lake_dir}/raw"
    for job in (questions.q1_tallest, questions.q2_multi_path_count, questions.q5_largest_gains, questions.q6_type_advantage):
        in_plan = job(spark, raw_lake).collect()
        written = job(spark, raw_lake, staging_dir=f"{lake_dir}/staging").collect()
        assert in_plan == written


@pytest.mark.parametrize(
    "job,kind",
    [
        (fetches.ingest_raw_creatures, "creature"),
        (fetches.ingest_raw_types, "type"),
        (fetches.ingest_raw_triggers, "evolution-trigger"),
        (fetches.ingest_raw_chains, "evolution-chain"),
    ],
)
def test_ingest_every_kind_round_trips(spark, lake, job, kind):
    got = job(spark, lake)
    schema = DOC_SCHEMAS[kind]
    want = sorted(json.dumps(_as_declared(d, schema), sort_keys=True) for d in _valid_bodies(lake, kind))
    rows = got.drop("dtinsert").collect()
    assert sorted(json.dumps(r.asDict(recursive=True), sort_keys=True) for r in rows) == want
    assert got.select("dtinsert").distinct().count() <= 1


def test_retry_recovery_on_made_up_log(spark):
    from nestlake.plans.fetches import retry_recovery

    # Made-up log: resource 1 fails twice then recovers; resource 2 never recovers;
    # resource 3 gets a 429, then an unusable 200, then a usable one; resource 4 never fails.
    rows = [
        (1, "creature", 1, 503, "2026-06-01 10:00:00", "x"), (2, "creature", 1, 503, "2026-06-01 10:10:00", "x"),
        (3, "creature", 1, 200, "2026-06-01 10:30:00", '{"id": 1}'), (4, "creature", 1, 200, "2026-06-01 11:00:00", '{"id": 1}'),
        (5, "creature", 2, 500, "2026-06-01 10:20:00", "x"), (6, "creature", 2, 404, "2026-06-01 12:00:00", None),
        (7, "type", 3, 429, "2026-06-01 10:05:00", None), (8, "type", 3, 200, "2026-06-01 10:15:00", '{"id": "3"}'),
        (9, "type", 3, 200, "2026-06-01 10:45:00", '{"id": 3}'), (10, "type", 4, 200, "2026-06-01 10:00:00", '{"id": 4}'),
        (10, "type", 4, 200, "2026-06-01 10:00:00", '{"id": 4}'),
    ]
    df = spark.createDataFrame(rows, "response_id long, kind string, resource_id long, status int, fetched_at string, body string")
    log = (df.withColumn("fetched_at", F.to_timestamp("fetched_at")).withColumn("landed_at", F.col("fetched_at"))
           .withColumn("url", F.lit("u")).withColumn("elapsed_ms", F.lit(1)))
    got = {(r["kind"], r["window_start"].hour): (r["n_failed"], r["n_recovered"], r["avg_attempts_to_recover"],
                                                  r["avg_minutes_to_recover"])
           for r in retry_recovery(classified(log)).collect()}
    assert got == {("creature", 10): (2, 1, 3.0, 30.0), ("type", 10): (1, 1, 3.0, 40.0)}
