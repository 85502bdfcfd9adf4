-- Bridge of creature and the links in forms; a null or empty array keeps one null row.
WITH u AS (SELECT id, unnest(CASE WHEN len(forms) > 0 THEN forms ELSE [NULL] END) AS e FROM creature_raw)
SELECT DISTINCT id AS creature_id, TRY_CAST(CASE WHEN regexp_full_match(string_split(e.url, '/')[-2], '-?[0-9]+') THEN string_split(e.url, '/')[-2] END AS BIGINT) AS forms_id, e.name AS forms_name, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS dtinsert
FROM u
