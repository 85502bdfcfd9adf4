"""Jobs over history, the fetch log and the catalogue against their expected-result SQL."""

import pytest

from nestlake.plans import catalogue, fetches, history
from nestlake.plans.sql import load_sql
from tests.compare import assert_same

JOBS = {
    "entity_latest_version": history.entity_latest_version,
    "entity_snapshot_as_of": history.entity_snapshot_as_of,
    "duplicate_document_report": history.duplicate_document_report,
    "entity_change_log": history.entity_change_log,
    "entity_history_scd2": history.entity_history_scd2,
    "fetch_outcomes": fetches.fetch_outcomes,
    "fetch_retry_episodes": fetches.fetch_retry_episodes,
    "quarantine_bad_bodies": fetches.quarantine_bad_bodies,
    "fetch_landing": fetches.fetch_landing,
    "missing_resource_ids": fetches.missing_resource_ids,
    "schema_drift_report": fetches.schema_drift_report,
    "type_population": catalogue.type_population,
    "move_popularity": catalogue.move_popularity,
    "moves_by_method_pivot": catalogue.moves_by_method_pivot,
    "exclusive_moves": catalogue.exclusive_moves,
    "stat_totals_ranked": catalogue.stat_totals_ranked,
    "tallest_per_type": catalogue.tallest_per_type,
    "type_pair_counts": catalogue.type_pair_counts,
    "past_type_changes": catalogue.past_type_changes,
    "version_presence": catalogue.version_presence,
    "ability_popularity": catalogue.ability_popularity,
    "stat_percentile_rank": catalogue.stat_percentile_rank,
}

ORDERED = {"move_cooccurrence_top": catalogue.move_cooccurrence_top}


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_ordered_job_matches_sql(spark, lake, name):
    assert_same(ORDERED[name](spark, lake), load_sql(name), lake, ordered=True)
