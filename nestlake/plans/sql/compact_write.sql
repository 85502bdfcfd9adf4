-- The moves staging table, compacted.
WITH m AS (SELECT id, unnest(CASE WHEN len(moves) > 0 THEN moves ELSE [NULL] END) AS mv FROM creature_raw),
     d AS (SELECT id, mv.move AS move, unnest(CASE WHEN len(mv.version_group_details) > 0 THEN mv.version_group_details ELSE [NULL] END) AS det FROM m)
SELECT DISTINCT id AS creature_id, TRY_CAST(CASE WHEN regexp_full_match(string_split(move.url, '/')[-2], '-?[0-9]+') THEN string_split(move.url, '/')[-2] END AS BIGINT) AS move_id, move.name AS move_name,
       TRY_CAST(CASE WHEN regexp_full_match(string_split(det.move_learn_method.url, '/')[-2], '-?[0-9]+') THEN string_split(det.move_learn_method.url, '/')[-2] END AS BIGINT) AS move_learn_method_id, det.move_learn_method.name AS move_learn_method_name,
       TRY_CAST(CASE WHEN regexp_full_match(string_split(det.version_group.url, '/')[-2], '-?[0-9]+') THEN string_split(det.version_group.url, '/')[-2] END AS BIGINT) AS version_group_id, det.version_group.name AS version_group_name, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS dtinsert
FROM d
