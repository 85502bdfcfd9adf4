WITH stg_entity AS (SELECT DISTINCT id, name, "order", weight, height, is_default,
       TRY_CAST(CASE WHEN regexp_full_match(string_split(location_area_encounters, '/')[-2], '-?[0-9]+') THEN string_split(location_area_encounters, '/')[-2] END AS BIGINT) AS location_area_encounters,
       base_experience, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS dtinsert
FROM creature_raw),
stg_chain_level1 AS (SELECT * FROM (WITH r AS (SELECT id, chain, baby_trigger_item, unnest(CASE WHEN len(chain.evolution_details) > 0 THEN chain.evolution_details ELSE [NULL] END) AS det FROM chain_raw)
SELECT DISTINCT id AS evol_chain_id, TRY_CAST(CASE WHEN regexp_full_match(string_split(chain.species.url, '/')[-2], '-?[0-9]+') THEN string_split(chain.species.url, '/')[-2] END AS BIGINT) AS species_id, chain.is_baby AS is_baby,
       baby_trigger_item.name AS baby_trigger_item, TRY_CAST(CASE WHEN regexp_full_match(string_split(baby_trigger_item.url, '/')[-2], '-?[0-9]+') THEN string_split(baby_trigger_item.url, '/')[-2] END AS BIGINT) AS baby_trigger_item_id,
       det AS evolution_details, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS dtinsert
FROM r)),
stg_types AS (SELECT * FROM (WITH u AS (SELECT id, unnest(CASE WHEN len(types) > 0 THEN types ELSE [NULL] END) AS e FROM creature_raw)
SELECT DISTINCT id AS creature_id, TRY_CAST(CASE WHEN regexp_full_match(string_split(e.type.url, '/')[-2], '-?[0-9]+') THEN string_split(e.type.url, '/')[-2] END AS BIGINT) AS type_id, e.type.name AS type_name, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS dtinsert
FROM u)),
stg_damage_to AS (SELECT * FROM (WITH u AS (SELECT id, name, unnest(CASE WHEN len(damage_relations.double_damage_to) > 0 THEN damage_relations.double_damage_to ELSE [NULL] END) AS e FROM type_raw)
SELECT DISTINCT id AS type_id, name AS type_name, TRY_CAST(CASE WHEN regexp_full_match(string_split(e.url, '/')[-2], '-?[0-9]+') THEN string_split(e.url, '/')[-2] END AS BIGINT) AS damage_to_id, e.name AS damage_to_name, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS dtinsert
FROM u)),
roots AS (SELECT e.*, l.evol_chain_id FROM stg_entity e JOIN stg_chain_level1 l ON l.species_id = e.id),
edges AS (SELECT t.creature_id, t.type_name, d.damage_to_name FROM stg_types t JOIN stg_damage_to d ON d.type_id = t.type_id),
grp AS (SELECT DISTINCT r.id, r.name, e.type_name, e.damage_to_name FROM roots r JOIN edges e ON e.creature_id = r.id),
pop AS (SELECT type_name, count(*) AS pop FROM stg_types GROUP BY type_name)
SELECT g.name, sum(p.pop)::BIGINT AS score FROM grp g JOIN pop p ON p.type_name = g.damage_to_name
GROUP BY g.name ORDER BY score DESC, name ASC NULLS LAST LIMIT 10
