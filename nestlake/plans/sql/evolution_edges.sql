-- Parent-to-child evolution edges at all depths.
WITH n2 AS (SELECT id, chain.species AS ps, unnest(chain.evolves_to) AS node FROM chain_raw),
n3 AS (SELECT id, node.species AS ps, unnest(node.evolves_to) AS node FROM n2),
er AS (SELECT id AS evol_chain_id, TRY_CAST(CASE WHEN regexp_full_match(string_split(ps.url, '/')[-2], '-?[0-9]+') THEN string_split(ps.url, '/')[-2] END AS BIGINT) AS parent_species_id, TRY_CAST(CASE WHEN regexp_full_match(string_split(node.species.url, '/')[-2], '-?[0-9]+') THEN string_split(node.species.url, '/')[-2] END AS BIGINT) AS child_species_id,
              2 AS child_depth, node.evolution_details AS details FROM n2
       UNION ALL
       SELECT id, TRY_CAST(CASE WHEN regexp_full_match(string_split(ps.url, '/')[-2], '-?[0-9]+') THEN string_split(ps.url, '/')[-2] END AS BIGINT), TRY_CAST(CASE WHEN regexp_full_match(string_split(node.species.url, '/')[-2], '-?[0-9]+') THEN string_split(node.species.url, '/')[-2] END AS BIGINT), 3, node.evolution_details FROM n3),
d AS (SELECT evol_chain_id, parent_species_id, child_species_id, child_depth, unnest(details) AS d FROM er
      UNION ALL SELECT evol_chain_id, parent_species_id, child_species_id, child_depth, NULL FROM er)
SELECT evol_chain_id, parent_species_id, child_species_id, child_depth::INTEGER AS child_depth,
       count(DISTINCT d)::BIGINT AS n_condition_sets
FROM d GROUP BY ALL
