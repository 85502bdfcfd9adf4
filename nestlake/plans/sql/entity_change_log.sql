-- Which top-level fields changed at each load of each creature id.
WITH s AS (SELECT id, dtinsert, count(*) AS n_rows_at_stamp,
           list_sort(list_distinct(list({'v': "name"}))) AS "name",
           list_sort(list_distinct(list({'v': "order"}))) AS "order",
           list_sort(list_distinct(list({'v': "weight"}))) AS "weight",
           list_sort(list_distinct(list({'v': "height"}))) AS "height",
           list_sort(list_distinct(list({'v': "is_default"}))) AS "is_default",
           list_sort(list_distinct(list({'v': "location_area_encounters"}))) AS "location_area_encounters",
           list_sort(list_distinct(list({'v': "base_experience"}))) AS "base_experience",
           list_sort(list_distinct(list({'v': "species"}))) AS "species",
           list_sort(list_distinct(list({'v': "abilities"}))) AS "abilities",
           list_sort(list_distinct(list({'v': "forms"}))) AS "forms",
           list_sort(list_distinct(list({'v': "game_indices"}))) AS "game_indices",
           list_sort(list_distinct(list({'v': "held_items"}))) AS "held_items",
           list_sort(list_distinct(list({'v': "moves"}))) AS "moves",
           list_sort(list_distinct(list({'v': "past_types"}))) AS "past_types",
           list_sort(list_distinct(list({'v': "stats"}))) AS "stats",
           list_sort(list_distinct(list({'v': "types"}))) AS "types"
           FROM creature_raw GROUP BY id, dtinsert),
o AS (SELECT *, lag(dtinsert) OVER (PARTITION BY id ORDER BY dtinsert) AS prev_dtinsert FROM s)
SELECT c.id, c.dtinsert, c.prev_dtinsert,
       list_sort(list_filter([CASE WHEN c."abilities" IS DISTINCT FROM p."abilities" THEN 'abilities' END, CASE WHEN c."base_experience" IS DISTINCT FROM p."base_experience" THEN 'base_experience' END, CASE WHEN c."forms" IS DISTINCT FROM p."forms" THEN 'forms' END, CASE WHEN c."game_indices" IS DISTINCT FROM p."game_indices" THEN 'game_indices' END, CASE WHEN c."height" IS DISTINCT FROM p."height" THEN 'height' END, CASE WHEN c."held_items" IS DISTINCT FROM p."held_items" THEN 'held_items' END, CASE WHEN c."is_default" IS DISTINCT FROM p."is_default" THEN 'is_default' END, CASE WHEN c."location_area_encounters" IS DISTINCT FROM p."location_area_encounters" THEN 'location_area_encounters' END, CASE WHEN c."moves" IS DISTINCT FROM p."moves" THEN 'moves' END, CASE WHEN c."name" IS DISTINCT FROM p."name" THEN 'name' END, CASE WHEN c."order" IS DISTINCT FROM p."order" THEN 'order' END, CASE WHEN c."past_types" IS DISTINCT FROM p."past_types" THEN 'past_types' END, CASE WHEN c."species" IS DISTINCT FROM p."species" THEN 'species' END, CASE WHEN c."stats" IS DISTINCT FROM p."stats" THEN 'stats' END, CASE WHEN c."types" IS DISTINCT FROM p."types" THEN 'types' END, CASE WHEN c."weight" IS DISTINCT FROM p."weight" THEN 'weight' END], lambda x: x IS NOT NULL)) AS changed_fields,
       c.n_rows_at_stamp::BIGINT AS n_rows_at_stamp
FROM o c JOIN s p ON p.id = c.id AND p.dtinsert = c.prev_dtinsert
