-- Directed type triangles, smallest id first.
WITH e AS (SELECT DISTINCT id AS src, TRY_CAST(CASE WHEN regexp_full_match(string_split(u, '/')[-2], '-?[0-9]+') THEN string_split(u, '/')[-2] END AS BIGINT) AS dst
      FROM (SELECT id, unnest(damage_relations.double_damage_to).url AS u FROM type_raw) WHERE TRY_CAST(CASE WHEN regexp_full_match(string_split(u, '/')[-2], '-?[0-9]+') THEN string_split(u, '/')[-2] END AS BIGINT) IS NOT NULL)
SELECT DISTINCT ab.src AS a, ab.dst AS b, bc.dst AS c
FROM e ab JOIN e bc ON bc.src = ab.dst JOIN e ca ON ca.src = bc.dst AND ca.dst = ab.src
WHERE ab.src < ab.dst AND ab.src < bc.dst AND ab.dst <> bc.dst
