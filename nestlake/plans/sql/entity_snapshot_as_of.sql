-- The creature table as it stood on 2026-04-01 00:00 UTC.
WITH r AS (SELECT * FROM creature_raw WHERE dtinsert <= TIMESTAMPTZ '2026-04-01 00:00:00+00')
SELECT DISTINCT r.* FROM r JOIN (SELECT id, max(dtinsert) AS m FROM r GROUP BY id) l ON r.id = l.id AND r.dtinsert = l.m
