-- Distinct ability rows.
WITH u AS (SELECT id, unnest(CASE WHEN len(abilities) > 0 THEN abilities ELSE [NULL] END) AS e FROM creature_raw)
SELECT DISTINCT id AS creature_id, TRY_CAST(CASE WHEN regexp_full_match(string_split(e.ability.url, '/')[-2], '-?[0-9]+') THEN string_split(e.ability.url, '/')[-2] END AS BIGINT) AS ability_id, e.ability.name AS ability_name
FROM u
