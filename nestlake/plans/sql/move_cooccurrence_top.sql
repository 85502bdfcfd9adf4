-- The 100 move pairs most often learnable together.
WITH current AS (
    SELECT DISTINCT c.* FROM creature_raw c
    JOIN (SELECT id, max(dtinsert) AS m FROM creature_raw GROUP BY id) l ON c.id = l.id AND c.dtinsert = l.m),
mv AS (SELECT id, TRY_CAST(CASE WHEN regexp_full_match(string_split(m.move.url, '/')[-2], '-?[0-9]+') THEN string_split(m.move.url, '/')[-2] END AS BIGINT) AS move_id, m.move.name AS move_name
       FROM (SELECT id, unnest(moves) AS m FROM current) WHERE m.move IS NOT NULL),
s AS (SELECT DISTINCT id, move_id FROM mv WHERE move_id IS NOT NULL)
SELECT a.move_id AS move_a, b.move_id AS move_b, count(*)::BIGINT AS n_creatures
FROM s a JOIN s b ON a.id = b.id AND a.move_id < b.move_id
GROUP BY ALL HAVING count(*) >= 2
ORDER BY n_creatures DESC, move_a, move_b LIMIT 100
