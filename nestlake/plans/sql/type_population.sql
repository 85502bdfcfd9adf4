-- Current creatures per type and slot.
WITH current AS (
    SELECT DISTINCT c.* FROM creature_raw c
    JOIN (SELECT id, max(dtinsert) AS m FROM creature_raw GROUP BY id) l ON c.id = l.id AND c.dtinsert = l.m),
t AS (SELECT id, unnest(types) AS t FROM current)
SELECT TRY_CAST(CASE WHEN regexp_full_match(string_split(t.type.url, '/')[-2], '-?[0-9]+') THEN string_split(t.type.url, '/')[-2] END AS BIGINT) AS type_id, t.type.name AS type_name, t.slot AS slot, count(DISTINCT id)::BIGINT AS n_creatures,
       coalesce(TRY_CAST(CASE WHEN regexp_full_match(string_split(t.type.url, '/')[-2], '-?[0-9]+') THEN string_split(t.type.url, '/')[-2] END AS BIGINT) IN (SELECT id FROM type_raw), false) AS known_type
FROM t GROUP BY ALL
