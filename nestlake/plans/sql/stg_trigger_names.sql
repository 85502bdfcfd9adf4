-- Localised trigger labels.
WITH u AS (SELECT id, unnest(CASE WHEN len(names) > 0 THEN names ELSE [NULL] END) AS n FROM trigger_raw)
SELECT DISTINCT id AS evol_trigger_id, TRY_CAST(CASE WHEN regexp_full_match(string_split(n.language.url, '/')[-2], '-?[0-9]+') THEN string_split(n.language.url, '/')[-2] END AS BIGINT) AS language_id, n.language.name AS language, n.name AS name, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS dtinsert
FROM u
