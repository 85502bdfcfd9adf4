-- Attacker-by-defender multipliers and side agreement.
WITH e AS (SELECT DISTINCT id AS src, TRY_CAST(CASE WHEN regexp_full_match(string_split(u, '/')[-2], '-?[0-9]+') THEN string_split(u, '/')[-2] END AS BIGINT) AS dst
      FROM (SELECT id, unnest(damage_relations.double_damage_to).url AS u FROM type_raw) WHERE TRY_CAST(CASE WHEN regexp_full_match(string_split(u, '/')[-2], '-?[0-9]+') THEN string_split(u, '/')[-2] END AS BIGINT) IS NOT NULL),
ids AS (SELECT DISTINCT id FROM type_raw),
fr AS (SELECT DISTINCT TRY_CAST(CASE WHEN regexp_full_match(string_split(u, '/')[-2], '-?[0-9]+') THEN string_split(u, '/')[-2] END AS BIGINT) AS src, id AS dst
       FROM (SELECT id, unnest(damage_relations.double_damage_from).url AS u FROM type_raw) WHERE TRY_CAST(CASE WHEN regexp_full_match(string_split(u, '/')[-2], '-?[0-9]+') THEN string_split(u, '/')[-2] END AS BIGINT) IS NOT NULL)
SELECT a.id AS attacker_id, d.id AS defender_id,
       CASE WHEN t.src IS NOT NULL OR f.src IS NOT NULL THEN 2.0 ELSE 1.0 END::DOUBLE AS multiplier,
       (t.src IS NOT NULL) = (f.src IS NOT NULL) AS agree
FROM ids a CROSS JOIN ids d
LEFT JOIN e t ON t.src = a.id AND t.dst = d.id
LEFT JOIN fr f ON f.src = a.id AND f.dst = d.id
