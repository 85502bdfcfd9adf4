"""Properties of the staging layer and shapes of the physical plans."""

import pytest
from pyspark.sql import functions as F

from nestlake.plans import questions, staging
from nestlake.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["stg_abilities", "stg_moves", "stg_chain_level2", "stg_entity"])
def test_landing_twice_leaves_staging_unchanged(spark, lake, name):
    spec = staging.STAGING_SPECS[name]
    raw = read_table(spark, lake, spec.source)
    once = staging.staging_frame(raw, name)
    twice = staging.staging_frame(raw.unionByName(raw), name)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_outer_unnesting_row_count(spark, lake):
    raw = read_table(spark, lake, "creature_raw")
    want = raw.select(F.greatest(F.coalesce(F.size("abilities"), F.lit(0)), F.lit(1)).alias("n")).agg(F.sum("n")).first()[0]
    assert staging.abilities_rows(raw).count() == want


@pytest.mark.parametrize("job", [questions.q2_multi_path_count, questions.q5_largest_gains, questions.q6_type_advantage])
def test_results_do_not_depend_on_partitioning(spark, lake, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = job(spark, lake).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = job(spark, lake).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


@pytest.mark.parametrize("name", sorted(staging.STAGING_SPECS))
def test_staging_plans_stay_in_the_jvm(spark, sf001, name):
    plan = _plan(staging.staging_from_lake(spark, sf001, name))
    assert "EvalPython" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize(
    "job", [questions.q1_tallest, questions.q3_top_roots_by_type, questions.q4_top_learners, questions.q5_largest_gains,
            questions.q6_type_advantage]
)
def test_question_plans_have_no_python_or_products(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_tallest_filter_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(questions.q1_tallest(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "StringContains(name,-)" in scan
    assert "moves" not in scan and "stats" not in scan
    assert "TakeOrderedAndProject" in plan


def test_learnings_are_not_broadcast(spark):
    """However small their scan looks, learnings may be many, so none of them are sent to every task."""
    from nestlake.plans.questions import move_frequency, top_learners

    roots = spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string")
    moves = spark.createDataFrame(
        [(1, "hop", "level-up", "red"), (2, "hop", "level-up", "red"), (2, "dig", "egg", "red")],
        "creature_id long, move_name string, move_learn_method_name string, version_group_name string",
    )
    stats = spark.createDataFrame([(1, "attack", 5), (2, "attack", 7)], "creature_id long, stat_name string, base_stat long")
    frequency = move_frequency(roots, moves)
    learners = top_learners(roots, moves, stats, ("hop", "red"))
    assert "Broadcast" not in _plan(frequency) + _plan(learners)
    assert [tuple(r) for r in frequency.collect()] == [("hop", "red", 2)]
    assert [tuple(r) for r in learners.collect()] == [("b", "red", 7), ("a", "red", 5)]


def test_bodies_are_checked_in_small_batches(spark):
    """Bodies may be long, so Python gets them in small batches and not ten thousand at once."""
    from nestlake.sources.fetch_log import LOG_SCHEMA, classified

    lines = classified(spark.createDataFrame([(1, "type", 5, "u", 200, None, None, 1, '{"id": 5}')], LOG_SCHEMA))
    assert "BatchEvalPython" in _plan(lines)
    assert lines.first().problem is None
