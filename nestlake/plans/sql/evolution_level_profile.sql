-- Spread of min_level per chain depth and trigger over distinct condition sets (quartiles: the smallest
-- value whose rank reaches the fraction), and the depth-3 sets whose level is not above the lowest level
-- among their parent's own condition sets in the same chain.
WITH n2 AS (SELECT id, chain.species AS parent, unnest(chain.evolves_to) AS node FROM chain_raw),
n3 AS (SELECT id, node.species AS parent, unnest(node.evolves_to) AS node FROM n2),
nodes AS (SELECT id, 2 AS depth, parent, node FROM n2 UNION ALL SELECT id, 3 AS depth, parent, node FROM n3),
unnested AS (
    SELECT id, depth, parent, node,
           unnest(CASE WHEN len(node.evolution_details) > 0 THEN node.evolution_details ELSE [NULL] END) AS d
    FROM nodes WHERE node IS NOT NULL),
sets AS (
    SELECT DISTINCT id AS evol_chain_id, depth, TRY_CAST(CASE WHEN regexp_full_match(string_split(parent.url, '/')[-2], '-?[0-9]+') THEN string_split(parent.url, '/')[-2] END AS BIGINT) AS parent_species_id,
           TRY_CAST(CASE WHEN regexp_full_match(string_split(node.species.url, '/')[-2], '-?[0-9]+') THEN string_split(node.species.url, '/')[-2] END AS BIGINT) AS species_id, d
    FROM unnested),
parent_level AS (
    SELECT evol_chain_id, species_id, min(d.min_level) AS parent_min_level FROM sets WHERE depth = 2 GROUP BY ALL),
levels AS (
    SELECT s.depth, TRY_CAST(CASE WHEN regexp_full_match(string_split(s.d.trigger.url, '/')[-2], '-?[0-9]+') THEN string_split(s.d.trigger.url, '/')[-2] END AS BIGINT) AS trigger_id, s.d.trigger.name AS trigger_name,
           s.d.min_level AS min_level, p.parent_min_level
    FROM sets s LEFT JOIN parent_level p
      ON s.depth = 3 AND s.evol_chain_id = p.evol_chain_id AND s.parent_species_id IS NOT DISTINCT FROM p.species_id)
SELECT depth, trigger_id, trigger_name, count(*) AS n_sets, count(min_level) AS n_with_level,
       min(min_level) AS min_level_min, list_sort(list(min_level) FILTER (WHERE min_level IS NOT NULL))[greatest(ceil(0.25 * count(min_level)), 1)::BIGINT] AS min_level_p25,
       list_sort(list(min_level) FILTER (WHERE min_level IS NOT NULL))[greatest(ceil(0.5 * count(min_level)), 1)::BIGINT] AS min_level_median, list_sort(list(min_level) FILTER (WHERE min_level IS NOT NULL))[greatest(ceil(0.75 * count(min_level)), 1)::BIGINT] AS min_level_p75,
       max(min_level) AS min_level_max, count(*) FILTER (WHERE min_level <= parent_min_level) AS n_not_above_parent
FROM levels GROUP BY depth, trigger_id, trigger_name
