-- Moves exactly one current creature can learn.
WITH current AS (
    SELECT DISTINCT c.* FROM creature_raw c
    JOIN (SELECT id, max(dtinsert) AS m FROM creature_raw GROUP BY id) l ON c.id = l.id AND c.dtinsert = l.m),
mv AS (SELECT id, TRY_CAST(CASE WHEN regexp_full_match(string_split(m.move.url, '/')[-2], '-?[0-9]+') THEN string_split(m.move.url, '/')[-2] END AS BIGINT) AS move_id, m.move.name AS move_name
       FROM (SELECT id, unnest(moves) AS m FROM current) WHERE m.move IS NOT NULL)
SELECT move_id, min(move_name) AS move_name, min(id) AS creature_id
FROM mv WHERE move_id IS NOT NULL GROUP BY move_id HAVING count(DISTINCT id) = 1
