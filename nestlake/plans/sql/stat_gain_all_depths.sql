-- Statistic gains along every evolution edge.
WITH current AS (
    SELECT DISTINCT c.* FROM creature_raw c
    JOIN (SELECT id, max(dtinsert) AS m FROM creature_raw GROUP BY id) l ON c.id = l.id AND c.dtinsert = l.m),
n2 AS (SELECT id, chain.species AS ps, unnest(chain.evolves_to) AS node FROM chain_raw),
n3 AS (SELECT id, node.species AS ps, unnest(node.evolves_to) AS node FROM n2),
er AS (SELECT id AS evol_chain_id, TRY_CAST(CASE WHEN regexp_full_match(string_split(ps.url, '/')[-2], '-?[0-9]+') THEN string_split(ps.url, '/')[-2] END AS BIGINT) AS parent_species_id, TRY_CAST(CASE WHEN regexp_full_match(string_split(node.species.url, '/')[-2], '-?[0-9]+') THEN string_split(node.species.url, '/')[-2] END AS BIGINT) AS child_species_id,
              2 AS child_depth, node.evolution_details AS details FROM n2
       UNION ALL
       SELECT id, TRY_CAST(CASE WHEN regexp_full_match(string_split(ps.url, '/')[-2], '-?[0-9]+') THEN string_split(ps.url, '/')[-2] END AS BIGINT), TRY_CAST(CASE WHEN regexp_full_match(string_split(node.species.url, '/')[-2], '-?[0-9]+') THEN string_split(node.species.url, '/')[-2] END AS BIGINT), 3, node.evolution_details FROM n3),
e AS (SELECT parent_species_id, child_species_id, min(child_depth) AS child_depth FROM er
      WHERE parent_species_id IS NOT NULL AND child_species_id IS NOT NULL GROUP BY ALL),
v AS (SELECT id, s.stat.name AS stat_name, max(s.base_stat) AS v FROM (SELECT id, unnest(stats) AS s FROM current)
      WHERE s.stat.name IS NOT NULL AND s.base_stat IS NOT NULL GROUP BY ALL)
SELECT e.parent_species_id, e.child_species_id, p.stat_name, c.v - p.v AS gain, e.child_depth::INTEGER AS child_depth
FROM e JOIN v p ON p.id = e.parent_species_id JOIN v c ON c.id = e.child_species_id AND c.stat_name = p.stat_name
