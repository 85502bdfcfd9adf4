"""Output schemas of the staging tables and questions: names, order and types."""

import pytest

from nestlake.plans import questions, staging

DETAIL = (
    "gender bigint, held_item_id bigint, held_item_name string, item_id bigint, item_name string, "
    "known_move_id bigint, known_move_name string, known_move_type_id bigint, known_move_type_name string, "
    "location_id bigint, location_name string, min_affection bigint, min_beauty bigint, min_happiness bigint, "
    "min_level bigint, needs_overworld_rain boolean, party_species_id bigint, party_species_name string, "
    "party_type_id bigint, party_type_name string, relative_physical_stats bigint, time_of_day string, "
    "trade_species_id bigint, trade_species_name string, trigger_id bigint, trigger_name string, turn_upside_down boolean"
)

STAGING = {
    "stg_entity": "id bigint, name string, order bigint, weight bigint, height bigint, is_default boolean, "
                  "location_area_encounters bigint, base_experience bigint, dtinsert timestamp",
    "stg_species": "creature_id bigint, species_id bigint, species_name string, dtinsert timestamp",
    "stg_abilities": "creature_id bigint, ability_id bigint, ability_name string, dtinsert timestamp",
    "stg_forms": "creature_id bigint, forms_id bigint, forms_name string, dtinsert timestamp",
    "stg_game_versions": "creature_id bigint, version_id bigint, version_name string, dtinsert timestamp",
    "stg_items": "creature_id bigint, item_id bigint, item_name string, dtinsert timestamp",
    "stg_moves": "creature_id bigint, move_id bigint, move_name string, move_learn_method_id bigint, "
                 "move_learn_method_name string, version_group_id bigint, version_group_name string, dtinsert timestamp",
    "stg_past_types": "creature_id bigint, generation_id bigint, generation_name string, type_id bigint, "
                      "type_name string, slot bigint, dtinsert timestamp",
    "stg_stats": "creature_id bigint, stat_id bigint, stat_name string, base_stat bigint, effort bigint, dtinsert timestamp",
    "stg_types": "creature_id bigint, type_id bigint, type_name string, dtinsert timestamp",
    "stg_damage_from": "type_id bigint, type_name string, damage_from_id bigint, damage_from_name string, dtinsert timestamp",
    "stg_damage_to": "type_id bigint, type_name string, damage_to_id bigint, damage_to_name string, dtinsert timestamp",
    "stg_triggers": "evol_trigger_id bigint, evol_trigger_name string, dtinsert timestamp",
    "stg_trigger_names": "evol_trigger_id bigint, language_id bigint, language string, name string, dtinsert timestamp",
    "stg_chain_level2": f"evol_chain_id bigint, species_id bigint, is_baby boolean, {DETAIL}, dtinsert timestamp",
    "stg_chain_level3": f"evol_chain_id bigint, species_id bigint, is_baby boolean, {DETAIL}, dtinsert timestamp",
}

QUESTIONS = {
    questions.q1_tallest: "name string, height_m double",
    questions.q2_multi_path_count: "n_species bigint",
    questions.q3_top_roots_by_type: "name string, base_experience bigint",
    questions.q4_move_frequency: "move_name string, version_group_name string, n bigint",
    questions.q4_top_learners: "name string, version_group_name string, base_stat bigint",
    questions.q5_largest_gains: "parent_name string, child_name string, stat_name string, gain bigint",
    questions.q6_type_advantage: "name string, score bigint",
}


def _ddl(df) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


@pytest.mark.parametrize("name", sorted(STAGING))
def test_staging_schema(spark, sf0001, name):
    assert _ddl(staging.staging_from_lake(spark, sf0001, name)) == STAGING[name]


@pytest.mark.parametrize("job", list(QUESTIONS), ids=lambda j: j.__name__)
def test_question_schema(spark, sf0001, job):
    assert _ddl(job(spark, sf0001)) == QUESTIONS[job]
