-- Condition sets and level requirements per evolution trigger.
WITH sets AS (SELECT * FROM (WITH n AS (SELECT id, unnest(chain.evolves_to) AS node FROM chain_raw),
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
FROM d) UNION ALL SELECT * FROM (WITH n2 AS (SELECT id, unnest(chain.evolves_to) AS node2 FROM chain_raw),
     n AS (SELECT id, unnest(node2.evolves_to) AS node FROM n2),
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
FROM d))
SELECT trigger_id, trigger_name, count(*)::BIGINT AS n_sets, count(min_level)::BIGINT AS n_with_level,
       min(min_level) AS min_level_min, max(min_level) AS min_level_max, avg(min_level)::DOUBLE AS min_level_avg,
       coalesce(trigger_id IN (SELECT id FROM trigger_raw), false) AS known_trigger
FROM sets GROUP BY ALL
