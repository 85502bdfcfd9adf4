-- filter equals.
WITH stg_types AS (SELECT * EXCLUDE (dtinsert) FROM (WITH u AS (SELECT id, unnest(CASE WHEN len(types) > 0 THEN types ELSE [NULL] END) AS e FROM creature_raw)
SELECT DISTINCT id AS creature_id, TRY_CAST(CASE WHEN regexp_full_match(string_split(e.type.url, '/')[-2], '-?[0-9]+') THEN string_split(e.type.url, '/')[-2] END AS BIGINT) AS type_id, e.type.name AS type_name, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS dtinsert
FROM u))
SELECT * FROM stg_types WHERE type_name = 'frost'
