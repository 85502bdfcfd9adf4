-- Percentile of every current statistic value.
WITH current AS (
    SELECT DISTINCT c.* FROM creature_raw c
    JOIN (SELECT id, max(dtinsert) AS m FROM creature_raw GROUP BY id) l ON c.id = l.id AND c.dtinsert = l.m),
sv AS (SELECT DISTINCT id, s.stat.name AS stat_name, s.base_stat AS base_stat
       FROM (SELECT id, unnest(stats) AS s FROM current) WHERE s.stat.name IS NOT NULL AND s.base_stat IS NOT NULL)
SELECT id, stat_name, base_stat,
       CASE WHEN count(*) OVER (PARTITION BY stat_name) <= 1 THEN 0.0
            ELSE (rank() OVER (PARTITION BY stat_name ORDER BY base_stat) - 1) / (count(*) OVER (PARTITION BY stat_name) - 1) END AS pct
FROM sv
