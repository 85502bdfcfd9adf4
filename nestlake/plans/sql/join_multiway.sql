-- join multiway.
WITH stg_entity AS (SELECT * EXCLUDE (dtinsert) FROM (SELECT DISTINCT id, name, "order", weight, height, is_default,
       TRY_CAST(CASE WHEN regexp_full_match(string_split(location_area_encounters, '/')[-2], '-?[0-9]+') THEN string_split(location_area_encounters, '/')[-2] END AS BIGINT) AS location_area_encounters,
       base_experience, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS dtinsert
FROM creature_raw)),
stg_chain_level1 AS (SELECT * EXCLUDE (dtinsert) FROM (WITH r AS (SELECT id, chain, baby_trigger_item, unnest(CASE WHEN len(chain.evolution_details) > 0 THEN chain.evolution_details ELSE [NULL] END) AS det FROM chain_raw)
SELECT DISTINCT id AS evol_chain_id, TRY_CAST(CASE WHEN regexp_full_match(string_split(chain.species.url, '/')[-2], '-?[0-9]+') THEN string_split(chain.species.url, '/')[-2] END AS BIGINT) AS species_id, chain.is_baby AS is_baby,
       baby_trigger_item.name AS baby_trigger_item, TRY_CAST(CASE WHEN regexp_full_match(string_split(baby_trigger_item.url, '/')[-2], '-?[0-9]+') THEN string_split(baby_trigger_item.url, '/')[-2] END AS BIGINT) AS baby_trigger_item_id,
       det AS evolution_details, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS dtinsert
FROM r)),
stg_types AS (SELECT * EXCLUDE (dtinsert) FROM (WITH u AS (SELECT id, unnest(CASE WHEN len(types) > 0 THEN types ELSE [NULL] END) AS e FROM creature_raw)
SELECT DISTINCT id AS creature_id, TRY_CAST(CASE WHEN regexp_full_match(string_split(e.type.url, '/')[-2], '-?[0-9]+') THEN string_split(e.type.url, '/')[-2] END AS BIGINT) AS type_id, e.type.name AS type_name, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS dtinsert
FROM u))
SELECT e.id, e.name, e.base_experience, l.evol_chain_id FROM stg_entity e JOIN stg_chain_level1 l ON l.species_id = e.id
JOIN stg_types t ON t.creature_id = e.id WHERE t.type_name = 'frost'
