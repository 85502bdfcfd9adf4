-- Former types per generation.
WITH p AS (SELECT id, unnest(CASE WHEN len(past_types) > 0 THEN past_types ELSE [NULL] END) AS pt FROM creature_raw),
     t AS (SELECT id, pt.generation AS g, unnest(CASE WHEN len(pt.types) > 0 THEN pt.types ELSE [NULL] END) AS ty FROM p)
SELECT DISTINCT id AS creature_id, TRY_CAST(CASE WHEN regexp_full_match(string_split(g.url, '/')[-2], '-?[0-9]+') THEN string_split(g.url, '/')[-2] END AS BIGINT) AS generation_id, g.name AS generation_name, TRY_CAST(CASE WHEN regexp_full_match(string_split(ty.type.url, '/')[-2], '-?[0-9]+') THEN string_split(ty.type.url, '/')[-2] END AS BIGINT) AS type_id, ty.type.name AS type_name, ty.slot AS slot, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS dtinsert
FROM t
