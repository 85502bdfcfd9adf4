-- Damage links per side.
SELECT id AS type_id, 'from' AS side, TRY_CAST(CASE WHEN regexp_full_match(string_split(l.url, '/')[-2], '-?[0-9]+') THEN string_split(l.url, '/')[-2] END AS BIGINT) AS other_id, l.name AS other_name
FROM (SELECT id, unnest(CASE WHEN len(damage_relations.double_damage_from) > 0 THEN damage_relations.double_damage_from ELSE [NULL] END) AS l FROM type_raw)
UNION ALL
SELECT id, 'to', TRY_CAST(CASE WHEN regexp_full_match(string_split(l.url, '/')[-2], '-?[0-9]+') THEN string_split(l.url, '/')[-2] END AS BIGINT), l.name
FROM (SELECT id, unnest(CASE WHEN len(damage_relations.double_damage_to) > 0 THEN damage_relations.double_damage_to ELSE [NULL] END) AS l FROM type_raw)
