-- Validity intervals between content changes of each creature id.
WITH s AS (SELECT id, dtinsert, list_sort(list_distinct(list({"id": "id", "name": "name", "order": "order", "weight": "weight", "height": "height", "is_default": "is_default", "location_area_encounters": "location_area_encounters", "base_experience": "base_experience", "species": "species", "abilities": "abilities", "forms": "forms", "game_indices": "game_indices", "held_items": "held_items", "moves": "moves", "past_types": "past_types", "stats": "stats", "types": "types"}))) AS content
           FROM creature_raw GROUP BY id, dtinsert),
o AS (SELECT *, lag(content) OVER (PARTITION BY id ORDER BY dtinsert) AS prev_content,
             row_number() OVER (PARTITION BY id ORDER BY dtinsert) AS rn FROM s),
g AS (SELECT *, sum(CASE WHEN rn = 1 OR content IS DISTINCT FROM prev_content THEN 1 ELSE 0 END)
                 OVER (PARTITION BY id ORDER BY dtinsert) AS grp FROM o),
i AS (SELECT id, grp, min(dtinsert) AS valid_from, count(*) AS n_stamps, max(len(content)) AS n_contents FROM g GROUP BY id, grp)
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) IS NULL AS is_current,
       n_contents::BIGINT AS n_contents, n_stamps::BIGINT AS n_stamps
FROM i
