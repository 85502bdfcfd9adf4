-- Current creatures learning each move by each method.
WITH current AS (
    SELECT DISTINCT c.* FROM creature_raw c
    JOIN (SELECT id, max(dtinsert) AS m FROM creature_raw GROUP BY id) l ON c.id = l.id AND c.dtinsert = l.m),
m AS (SELECT id, unnest(moves) AS m FROM current),
d AS (SELECT id, m.move AS move, unnest(m.version_group_details) AS d FROM m WHERE m IS NOT NULL AND m.move IS NOT NULL),
learn AS (SELECT id, TRY_CAST(CASE WHEN regexp_full_match(string_split(move.url, '/')[-2], '-?[0-9]+') THEN string_split(move.url, '/')[-2] END AS BIGINT) AS move_id, move.name AS move_name, d.move_learn_method.name AS method_name,
                 TRY_CAST(CASE WHEN regexp_full_match(string_split(d.version_group.url, '/')[-2], '-?[0-9]+') THEN string_split(d.version_group.url, '/')[-2] END AS BIGINT) AS version_group_id
          FROM d WHERE d IS NOT NULL AND d.move_learn_method IS NOT NULL)
SELECT move_id, move_name, method_name, count(DISTINCT id)::BIGINT AS n_creatures,
       count(DISTINCT version_group_id)::BIGINT AS n_version_groups
FROM learn WHERE move_id IS NOT NULL GROUP BY ALL
