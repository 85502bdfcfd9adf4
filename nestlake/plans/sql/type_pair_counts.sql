-- Current creatures per pair of types held together.
WITH current AS (
    SELECT DISTINCT c.* FROM creature_raw c
    JOIN (SELECT id, max(dtinsert) AS m FROM creature_raw GROUP BY id) l ON c.id = l.id AND c.dtinsert = l.m),
s AS (SELECT DISTINCT id, t FROM (SELECT id, unnest(types).type.name AS t FROM current) WHERE t IS NOT NULL)
SELECT a.t AS type_a, b.t AS type_b, count(*)::BIGINT AS n_creatures
FROM s a JOIN s b ON a.id = b.id AND a.t < b.t GROUP BY ALL
