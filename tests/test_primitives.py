"""Each building-block job against its expected-result SQL."""

import pytest

from nestlake.plans import primitives, refresh
from nestlake.plans.sql import load_sql

JOBS = {
    "jsonl_append": primitives.jsonl_append,
    "parquet_scan": primitives.parquet_scan,
    "parquet_overwrite": primitives.parquet_overwrite,
    "compact_write": refresh.compact_staging_table,
    "project_rename": primitives.project_rename,
    "nested_project": primitives.nested_project,
    "derive_column": primitives.derive_column,
    "drop_column": primitives.drop_column,
    "filter_equals": primitives.filter_equals,
    "filter_conjunction": primitives.filter_conjunction,
    "filter_not_like": primitives.filter_not_like,
    "unnest_outer": primitives.unnest_outer,
    "unnest_chained": primitives.unnest_chained,
    "distinct_rows": primitives.distinct_rows,
    "unnest_inner": primitives.unnest_inner,
    "unnest_siblings": primitives.unnest_siblings,
    "flatten_tree": primitives.flatten_tree,
    "join_inner": primitives.join_inner,
    "join_multiway": primitives.join_multiway,
    "join_composite_self": primitives.join_composite_self,
    "column_delta": primitives.column_delta,
    "join_aggregate": primitives.join_aggregate,
    "group_count": primitives.group_count,
    "group_having": primitives.group_having,
    "group_sum": primitives.group_sum,
    "global_count": primitives.global_count,
    "union_all": primitives.union_all,
    "url_id": primitives.url_ids,
    "scale_round": primitives.scale_round_heights,
    "load_stamp": primitives.load_stamp,
}
ORDERED = {"sort_rows": primitives.sort_rows, "top_k": primitives.top_k}


def test_json_scan_matches_ingest_columns(spark, lake):
    from nestlake.plans import fetches

    scanned = primitives.json_scan(spark, lake)
    ingested = fetches.ingest_raw_creatures(spark, lake).drop("dtinsert")
    assert scanned.exceptAll(ingested).count() == 0 and ingested.exceptAll(scanned).count() == 0
