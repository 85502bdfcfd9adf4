-- Distinct move URLs and their ids.
SELECT DISTINCT m.move.url AS url, TRY_CAST(CASE WHEN regexp_full_match(string_split(m.move.url, '/')[-2], '-?[0-9]+') THEN string_split(m.move.url, '/')[-2] END AS BIGINT) AS id FROM (SELECT unnest(moves) AS m FROM creature_raw)
