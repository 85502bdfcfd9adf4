"""Tables written into a bounded number of files."""

from collections import Counter

from nestlake.plans.refresh import compact_table, refresh_lake
from nestlake.plans.staging import moves_rows, staging_frame
from nestlake.sources.tables import commit_parts, in_files, read_table, write_and_read, write_part


def test_rows_are_sorted_before_few_tasks_read_them(spark, tmp_path):
    rows = spark.createDataFrame([(i % 40, f"move {i % 3}") for i in range(200)], "id long, name string")
    plan = in_files(rows, 3)._jdf.queryExecution().executedPlan().toString()
    assert "RoundRobin" not in plan and plan.index("Exchange") < plan.index("Sort [name")
    written = write_and_read(rows, str(tmp_path / "t"), max_files=3)
    assert 1 <= len(written.inputFiles()) <= 3
    assert sorted(written.collect()) == sorted(rows.collect())


def test_many_rows_are_deduplicated_by_one_sort(spark):
    """Tasks that unnest moves keep no table of rows in memory, and rows need no second sort for the files."""
    link = "struct<name: string, url: string>"
    details = f"array<struct<move_learn_method: {link}, version_group: {link}>>"
    egg, red, hop = ("egg", "v2/learn/2/"), ("red", "v2/group/1/"), ("hop", "v2/move/3/")
    hops = [(hop, [(egg, red), (egg, red), (None, red), None]), (hop, None), (None, []), None]
    raw = spark.createDataFrame(
        [(1, hops), (1, hops), (1, hops[1:]), (2, hops), (None, hops), (None, None), (None, []), (3, None), (3, [])],
        f"id long, moves array<struct<move: {link}, version_group_details: {details}>>",
    )
    rows = staging_frame(raw, "stg_moves", to_write=True)
    plan = in_files(rows, 10)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" not in plan and plan.count("Sort [") == 1
    want = moves_rows(raw).distinct().collect()
    assert len(want) < moves_rows(raw).count()
    assert Counter(rows.drop("dtinsert").collect()) == Counter(want)


def test_compaction_leaves_rows_in_the_order_of_their_files(spark, tmp_path):
    """Compacting streams rows from the old files to the new ones; sorting them would fill a task's memory."""
    rows = [(3, "hop"), (1, "dig"), (None, "egg"), (3, "hop"), (2, None)]
    part = write_part(spark.createDataFrame(rows, "id long, name string").coalesce(1), str(tmp_path), "t")
    commit_parts(spark, str(tmp_path), {"t": [part]})
    compacted = compact_table(spark, str(tmp_path), "t", max_files=1)
    assert len(compacted.inputFiles()) == 1
    assert [tuple(r) for r in compacted.collect()] == rows


def test_refresh_writes_moves_in_order(spark, sf0001, tmp_path):
    """Moves are deduplicated by a sort, which takes less memory, so each file holds them in order."""
    refresh_lake(spark, sf0001, lake_dir=str(tmp_path))
    files = read_table(spark, f"{tmp_path}/staging", "stg_moves").inputFiles()
    groups = [[row[0] or "" for row in spark.read.parquet(f).select("version_group_name").collect()] for f in files]
    assert any(len(set(names)) > 1 for names in groups)
    assert all(names == sorted(names) for names in groups)
