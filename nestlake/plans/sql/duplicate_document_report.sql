-- Re-landing per creature id.
WITH rows_ AS (SELECT id, count(*) AS n_rows, count(DISTINCT dtinsert) AS n_stamps, min(dtinsert) AS first_stamp,
                      max(dtinsert) AS last_stamp FROM creature_raw GROUP BY id),
     d AS (SELECT id, count(*) AS n FROM (SELECT DISTINCT * FROM creature_raw) GROUP BY id),
     v AS (SELECT id, count(*) AS n FROM (SELECT DISTINCT * EXCLUDE (dtinsert) FROM creature_raw) GROUP BY id)
SELECT r.id, r.n_rows::BIGINT AS n_rows, (r.n_rows - d.n)::BIGINT AS n_exact_repeats, v.n::BIGINT AS n_versions,
       r.n_stamps::BIGINT AS n_stamps, r.first_stamp, r.last_stamp
FROM rows_ r JOIN d USING (id) JOIN v USING (id)
