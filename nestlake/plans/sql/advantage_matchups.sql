-- Current creatures each creature's types deal double damage to.
WITH current AS (
    SELECT DISTINCT c.* FROM creature_raw c
    JOIN (SELECT id, max(dtinsert) AS m FROM creature_raw GROUP BY id) l ON c.id = l.id AND c.dtinsert = l.m),
e AS (SELECT DISTINCT id AS src, TRY_CAST(CASE WHEN regexp_full_match(string_split(u, '/')[-2], '-?[0-9]+') THEN string_split(u, '/')[-2] END AS BIGINT) AS dst
      FROM (SELECT id, unnest(damage_relations.double_damage_to).url AS u FROM type_raw) WHERE TRY_CAST(CASE WHEN regexp_full_match(string_split(u, '/')[-2], '-?[0-9]+') THEN string_split(u, '/')[-2] END AS BIGINT) IS NOT NULL),
own AS (SELECT DISTINCT id, TRY_CAST(CASE WHEN regexp_full_match(string_split(u, '/')[-2], '-?[0-9]+') THEN string_split(u, '/')[-2] END AS BIGINT) AS t FROM (SELECT id, unnest(types).type.url AS u FROM current) WHERE TRY_CAST(CASE WHEN regexp_full_match(string_split(u, '/')[-2], '-?[0-9]+') THEN string_split(u, '/')[-2] END AS BIGINT) IS NOT NULL),
tgt AS (SELECT DISTINCT o.id, e.dst AS b FROM own o JOIN e ON e.src = o.t),
hit AS (SELECT tgt.id, count(DISTINCT own.id) AS n FROM tgt JOIN own ON own.t = tgt.b GROUP BY tgt.id)
SELECT i.id, coalesce(h.n, 0)::BIGINT AS n_targets FROM (SELECT DISTINCT id FROM current) i LEFT JOIN hit h USING (id)
