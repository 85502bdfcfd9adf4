-- Stat totals ranked within first-slot type.
WITH current AS (
    SELECT DISTINCT c.* FROM creature_raw c
    JOIN (SELECT id, max(dtinsert) AS m FROM creature_raw GROUP BY id) l ON c.id = l.id AND c.dtinsert = l.m),
pt AS (SELECT DISTINCT id, name,
              list_min(list_transform(list_filter(types, lambda t: t.slot = 1 AND t.type.name IS NOT NULL), lambda t: t.type.name)) AS primary_type,
              CASE WHEN len(list_filter(stats, lambda s: s.base_stat IS NOT NULL)) > 0
                   THEN list_sum(list_transform(list_filter(stats, lambda s: s.base_stat IS NOT NULL), lambda s: s.base_stat))::BIGINT END AS total
       FROM current)
SELECT id, name, primary_type, total,
       CASE WHEN total IS NOT NULL THEN (dense_rank() OVER (PARTITION BY primary_type ORDER BY total DESC NULLS LAST))::INTEGER END AS type_rank
FROM pt
