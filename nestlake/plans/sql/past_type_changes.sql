-- Earlier-generation types that differ from current ones.
WITH current AS (
    SELECT DISTINCT c.* FROM creature_raw c
    JOIN (SELECT id, max(dtinsert) AS m FROM creature_raw GROUP BY id) l ON c.id = l.id AND c.dtinsert = l.m),
p AS (SELECT id, list_sort(list_distinct(list_filter(list_transform(coalesce(types, []), lambda t: t.type.name), lambda n: n IS NOT NULL))) AS now_types,
             unnest(past_types) AS p FROM current),
q AS (SELECT id, p.generation.name AS generation_name,
             list_sort(list_distinct(list_filter(list_transform(coalesce(p.types, []), lambda t: t.type.name), lambda n: n IS NOT NULL))) AS then_types,
             now_types FROM p WHERE p.generation.name IS NOT NULL)
SELECT DISTINCT id, generation_name, then_types, now_types,
       list_sort(list_filter(now_types, lambda x: NOT list_contains(then_types, x))) AS added,
       list_sort(list_filter(then_types, lambda x: NOT list_contains(now_types, x))) AS removed
FROM q WHERE then_types <> now_types
