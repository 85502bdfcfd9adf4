WITH stg_entity AS (SELECT DISTINCT id, name, "order", weight, height, is_default,
       TRY_CAST(CASE WHEN regexp_full_match(string_split(location_area_encounters, '/')[-2], '-?[0-9]+') THEN string_split(location_area_encounters, '/')[-2] END AS BIGINT) AS location_area_encounters,
       base_experience, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS dtinsert
FROM creature_raw),
stg_chain_level1 AS (SELECT * FROM (WITH r AS (SELECT id, chain, baby_trigger_item, unnest(CASE WHEN len(chain.evolution_details) > 0 THEN chain.evolution_details ELSE [NULL] END) AS det FROM chain_raw)
SELECT DISTINCT id AS evol_chain_id, TRY_CAST(CASE WHEN regexp_full_match(string_split(chain.species.url, '/')[-2], '-?[0-9]+') THEN string_split(chain.species.url, '/')[-2] END AS BIGINT) AS species_id, chain.is_baby AS is_baby,
       baby_trigger_item.name AS baby_trigger_item, TRY_CAST(CASE WHEN regexp_full_match(string_split(baby_trigger_item.url, '/')[-2], '-?[0-9]+') THEN string_split(baby_trigger_item.url, '/')[-2] END AS BIGINT) AS baby_trigger_item_id,
       det AS evolution_details, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS dtinsert
FROM r)),
stg_moves AS (SELECT * FROM (WITH m AS (SELECT id, unnest(CASE WHEN len(moves) > 0 THEN moves ELSE [NULL] END) AS mv FROM creature_raw),
     d AS (SELECT id, mv.move AS move, unnest(CASE WHEN len(mv.version_group_details) > 0 THEN mv.version_group_details ELSE [NULL] END) AS det FROM m)
SELECT DISTINCT id AS creature_id, TRY_CAST(CASE WHEN regexp_full_match(string_split(move.url, '/')[-2], '-?[0-9]+') THEN string_split(move.url, '/')[-2] END AS BIGINT) AS move_id, move.name AS move_name,
       TRY_CAST(CASE WHEN regexp_full_match(string_split(det.move_learn_method.url, '/')[-2], '-?[0-9]+') THEN string_split(det.move_learn_method.url, '/')[-2] END AS BIGINT) AS move_learn_method_id, det.move_learn_method.name AS move_learn_method_name,
       TRY_CAST(CASE WHEN regexp_full_match(string_split(det.version_group.url, '/')[-2], '-?[0-9]+') THEN string_split(det.version_group.url, '/')[-2] END AS BIGINT) AS version_group_id, det.version_group.name AS version_group_name, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS dtinsert
FROM d)),
roots AS (SELECT e.*, l.evol_chain_id FROM stg_entity e JOIN stg_chain_level1 l ON l.species_id = e.id)
SELECT m.move_name, m.version_group_name, count(*)::BIGINT AS n
FROM roots r JOIN stg_moves m ON m.creature_id = r.id
WHERE m.move_learn_method_name = 'level-up'
GROUP BY m.move_name, m.version_group_name
ORDER BY n DESC, move_name ASC NULLS LAST, version_group_name ASC NULLS LAST
