-- Current creatures per ability and per held item.
WITH current AS (
    SELECT DISTINCT c.* FROM creature_raw c
    JOIN (SELECT id, max(dtinsert) AS m FROM creature_raw GROUP BY id) l ON c.id = l.id AND c.dtinsert = l.m),
l AS (SELECT id, 'ability' AS what, unnest(abilities).ability AS l FROM current
      UNION ALL SELECT id, 'item', unnest(held_items).item FROM current)
SELECT what, TRY_CAST(CASE WHEN regexp_full_match(string_split(l.url, '/')[-2], '-?[0-9]+') THEN string_split(l.url, '/')[-2] END AS BIGINT) AS link_id, l.name AS link_name, count(DISTINCT id)::BIGINT AS n_creatures, count(*)::BIGINT AS n_rows
FROM l WHERE l IS NOT NULL GROUP BY ALL
