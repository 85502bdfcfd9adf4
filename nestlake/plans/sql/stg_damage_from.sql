-- Type-advantage edges, "double damage from".
WITH u AS (SELECT id, name, unnest(CASE WHEN len(damage_relations.double_damage_from) > 0 THEN damage_relations.double_damage_from ELSE [NULL] END) AS e FROM type_raw)
SELECT DISTINCT id AS type_id, name AS type_name, TRY_CAST(CASE WHEN regexp_full_match(string_split(e.url, '/')[-2], '-?[0-9]+') THEN string_split(e.url, '/')[-2] END AS BIGINT) AS damage_from_id, e.name AS damage_from_name, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS dtinsert
FROM u
