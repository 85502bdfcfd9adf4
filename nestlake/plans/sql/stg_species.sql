-- Creature-to-species bridge.
SELECT DISTINCT id AS creature_id, TRY_CAST(CASE WHEN regexp_full_match(string_split(species.url, '/')[-2], '-?[0-9]+') THEN string_split(species.url, '/')[-2] END AS BIGINT) AS species_id, species.name AS species_name, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS dtinsert
FROM creature_raw
