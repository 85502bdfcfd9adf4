WITH stg_entity AS (SELECT DISTINCT id, name, "order", weight, height, is_default,
       TRY_CAST(CASE WHEN regexp_full_match(string_split(location_area_encounters, '/')[-2], '-?[0-9]+') THEN string_split(location_area_encounters, '/')[-2] END AS BIGINT) AS location_area_encounters,
       base_experience, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS dtinsert
FROM creature_raw)
SELECT name, round(height / 10, 2) AS height_m FROM stg_entity
WHERE name IS NOT NULL AND name NOT LIKE '%-%'
ORDER BY height_m DESC NULLS LAST, name ASC NULLS LAST LIMIT 10
