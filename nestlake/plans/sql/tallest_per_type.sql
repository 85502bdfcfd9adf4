-- The three tallest current creatures of each type.
WITH current AS (
    SELECT c.id, c.name, c.height, unnest(c.types).type.name AS type_name FROM creature_raw c
    JOIN (SELECT id, max(dtinsert) AS m FROM creature_raw GROUP BY id) l ON c.id = l.id AND c.dtinsert = l.m
    WHERE c.height IS NOT NULL),
heights AS (SELECT type_name, id, height, min(name) AS name FROM current WHERE type_name IS NOT NULL GROUP BY ALL),
candidates AS (SELECT * FROM heights QUALIFY row_number() OVER (PARTITION BY type_name, id ORDER BY height DESC) = 1),
r AS (SELECT *, row_number() OVER (PARTITION BY type_name ORDER BY height DESC, id) AS position FROM candidates)
SELECT type_name, position::INTEGER AS position, id, name, round(height / 10, 2) AS height_m FROM r WHERE position <= 3
