-- Current creatures per game version.
WITH current AS (
    SELECT DISTINCT c.* FROM creature_raw c
    JOIN (SELECT id, max(dtinsert) AS m FROM creature_raw GROUP BY id) l ON c.id = l.id AND c.dtinsert = l.m),
v AS (SELECT id, is_default, unnest(game_indices).version AS v FROM current)
SELECT TRY_CAST(CASE WHEN regexp_full_match(string_split(v.url, '/')[-2], '-?[0-9]+') THEN string_split(v.url, '/')[-2] END AS BIGINT) AS version_id, v.name AS version_name, count(DISTINCT id)::BIGINT AS n_creatures,
       count(DISTINCT id) FILTER (WHERE is_default)::BIGINT AS n_default
FROM v WHERE v IS NOT NULL GROUP BY ALL
