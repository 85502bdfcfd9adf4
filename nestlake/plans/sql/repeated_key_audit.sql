-- Ability (id, name) pairs on more than one staging row.
WITH s AS (SELECT * FROM (WITH u AS (SELECT id, unnest(CASE WHEN len(abilities) > 0 THEN abilities ELSE [NULL] END) AS e FROM creature_raw)
SELECT DISTINCT id AS creature_id, TRY_CAST(CASE WHEN regexp_full_match(string_split(e.ability.url, '/')[-2], '-?[0-9]+') THEN string_split(e.ability.url, '/')[-2] END AS BIGINT) AS ability_id, e.ability.name AS ability_name, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS dtinsert
FROM u))
SELECT ability_id AS key_id, ability_name AS key_name, count(*)::BIGINT AS n FROM s GROUP BY ALL HAVING count(*) > 1
