-- column delta.
WITH stg_entity AS (SELECT * EXCLUDE (dtinsert) FROM (SELECT DISTINCT id, name, "order", weight, height, is_default,
       TRY_CAST(CASE WHEN regexp_full_match(string_split(location_area_encounters, '/')[-2], '-?[0-9]+') THEN string_split(location_area_encounters, '/')[-2] END AS BIGINT) AS location_area_encounters,
       base_experience, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS dtinsert
FROM creature_raw)),
stg_chain_level1 AS (SELECT * EXCLUDE (dtinsert) FROM (WITH r AS (SELECT id, chain, baby_trigger_item, unnest(CASE WHEN len(chain.evolution_details) > 0 THEN chain.evolution_details ELSE [NULL] END) AS det FROM chain_raw)
SELECT DISTINCT id AS evol_chain_id, TRY_CAST(CASE WHEN regexp_full_match(string_split(chain.species.url, '/')[-2], '-?[0-9]+') THEN string_split(chain.species.url, '/')[-2] END AS BIGINT) AS species_id, chain.is_baby AS is_baby,
       baby_trigger_item.name AS baby_trigger_item, TRY_CAST(CASE WHEN regexp_full_match(string_split(baby_trigger_item.url, '/')[-2], '-?[0-9]+') THEN string_split(baby_trigger_item.url, '/')[-2] END AS BIGINT) AS baby_trigger_item_id,
       det AS evolution_details, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS dtinsert
FROM r)),
stg_chain_level2 AS (SELECT * EXCLUDE (dtinsert) FROM (WITH n AS (SELECT id, unnest(chain.evolves_to) AS node FROM chain_raw),
     d AS (SELECT id, node, unnest(CASE WHEN len(node.evolution_details) > 0 THEN node.evolution_details ELSE [NULL] END) AS det FROM n)
SELECT DISTINCT id AS evol_chain_id, TRY_CAST(CASE WHEN regexp_full_match(string_split(node.species.url, '/')[-2], '-?[0-9]+') THEN string_split(node.species.url, '/')[-2] END AS BIGINT) AS species_id, node.is_baby AS is_baby,
       det.gender AS gender,
       TRY_CAST(CASE WHEN regexp_full_match(string_split(det.held_item.url, '/')[-2], '-?[0-9]+') THEN string_split(det.held_item.url, '/')[-2] END AS BIGINT) AS held_item_id, det.held_item.name AS held_item_name,
       TRY_CAST(CASE WHEN regexp_full_match(string_split(det.item.url, '/')[-2], '-?[0-9]+') THEN string_split(det.item.url, '/')[-2] END AS BIGINT) AS item_id, det.item.name AS item_name,
       TRY_CAST(CASE WHEN regexp_full_match(string_split(det.known_move.url, '/')[-2], '-?[0-9]+') THEN string_split(det.known_move.url, '/')[-2] END AS BIGINT) AS known_move_id, det.known_move.name AS known_move_name,
       TRY_CAST(CASE WHEN regexp_full_match(string_split(det.known_move_type.url, '/')[-2], '-?[0-9]+') THEN string_split(det.known_move_type.url, '/')[-2] END AS BIGINT) AS known_move_type_id, det.known_move_type.name AS known_move_type_name,
       TRY_CAST(CASE WHEN regexp_full_match(string_split(det.location.url, '/')[-2], '-?[0-9]+') THEN string_split(det.location.url, '/')[-2] END AS BIGINT) AS location_id, det.location.name AS location_name,
       det.min_affection AS min_affection,
       det.min_beauty AS min_beauty,
       det.min_happiness AS min_happiness,
       det.min_level AS min_level,
       det.needs_overworld_rain AS needs_overworld_rain,
       TRY_CAST(CASE WHEN regexp_full_match(string_split(det.party_species.url, '/')[-2], '-?[0-9]+') THEN string_split(det.party_species.url, '/')[-2] END AS BIGINT) AS party_species_id, det.party_species.name AS party_species_name,
       TRY_CAST(CASE WHEN regexp_full_match(string_split(det.party_type.url, '/')[-2], '-?[0-9]+') THEN string_split(det.party_type.url, '/')[-2] END AS BIGINT) AS party_type_id, det.party_type.name AS party_type_name,
       det.relative_physical_stats AS relative_physical_stats,
       det.time_of_day AS time_of_day,
       TRY_CAST(CASE WHEN regexp_full_match(string_split(det.trade_species.url, '/')[-2], '-?[0-9]+') THEN string_split(det.trade_species.url, '/')[-2] END AS BIGINT) AS trade_species_id, det.trade_species.name AS trade_species_name,
       TRY_CAST(CASE WHEN regexp_full_match(string_split(det.trigger.url, '/')[-2], '-?[0-9]+') THEN string_split(det.trigger.url, '/')[-2] END AS BIGINT) AS trigger_id, det.trigger.name AS trigger_name,
       det.turn_upside_down AS turn_upside_down, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS dtinsert
FROM d)),
stg_stats AS (SELECT * EXCLUDE (dtinsert) FROM (WITH s AS (SELECT id, unnest(CASE WHEN len(stats) > 0 THEN stats ELSE [NULL] END) AS st FROM creature_raw)
SELECT DISTINCT id AS creature_id, TRY_CAST(CASE WHEN regexp_full_match(string_split(st.stat.url, '/')[-2], '-?[0-9]+') THEN string_split(st.stat.url, '/')[-2] END AS BIGINT) AS stat_id, st.stat.name AS stat_name, st.base_stat AS base_stat, st.effort AS effort, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS dtinsert
FROM s)),
par AS (SELECT l.evol_chain_id, s.stat_name, e.name, s.base_stat FROM stg_entity e JOIN stg_chain_level1 l ON l.species_id = e.id JOIN stg_stats s ON s.creature_id = e.id),
chi AS (SELECT l.evol_chain_id, s.stat_name, e.name, s.base_stat FROM stg_entity e JOIN stg_chain_level2 l ON l.species_id = e.id JOIN stg_stats s ON s.creature_id = e.id)
SELECT p.evol_chain_id, p.stat_name, p.name AS parent_name, c.name AS child_name, c.base_stat - p.base_stat AS gain
FROM par p JOIN chi c ON p.evol_chain_id = c.evol_chain_id AND p.stat_name = c.stat_name
