-- Shortest double-damage chains between types.
WITH RECURSIVE e AS (SELECT DISTINCT id AS src, TRY_CAST(CASE WHEN regexp_full_match(string_split(u, '/')[-2], '-?[0-9]+') THEN string_split(u, '/')[-2] END AS BIGINT) AS dst
      FROM (SELECT id, unnest(damage_relations.double_damage_to).url AS u FROM type_raw) WHERE TRY_CAST(CASE WHEN regexp_full_match(string_split(u, '/')[-2], '-?[0-9]+') THEN string_split(u, '/')[-2] END AS BIGINT) IS NOT NULL),
p(src, dst, hops) AS (SELECT src, dst, 1 FROM e
                      UNION SELECT p.src, e.dst, p.hops + 1 FROM p JOIN e ON p.dst = e.src WHERE p.hops < 40)
SELECT src AS source_id, dst AS target_id, min(hops)::INTEGER AS hops FROM p GROUP BY ALL
