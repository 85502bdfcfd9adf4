-- group sum.
WITH stg_stats AS (SELECT * EXCLUDE (dtinsert) FROM (WITH s AS (SELECT id, unnest(CASE WHEN len(stats) > 0 THEN stats ELSE [NULL] END) AS st FROM creature_raw)
SELECT DISTINCT id AS creature_id, TRY_CAST(CASE WHEN regexp_full_match(string_split(st.stat.url, '/')[-2], '-?[0-9]+') THEN string_split(st.stat.url, '/')[-2] END AS BIGINT) AS stat_id, st.stat.name AS stat_name, st.base_stat AS base_stat, st.effort AS effort, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS dtinsert
FROM s))
SELECT stat_name, sum(base_stat)::BIGINT AS total FROM stg_stats GROUP BY stat_name
