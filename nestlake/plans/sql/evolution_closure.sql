-- Ancestor-descendant species pairs with shortest distance.
WITH RECURSIVE n2 AS (SELECT id, chain.species AS ps, unnest(chain.evolves_to) AS node FROM chain_raw),
n3 AS (SELECT id, node.species AS ps, unnest(node.evolves_to) AS node FROM n2),
er AS (SELECT id AS evol_chain_id, TRY_CAST(CASE WHEN regexp_full_match(string_split(ps.url, '/')[-2], '-?[0-9]+') THEN string_split(ps.url, '/')[-2] END AS BIGINT) AS parent_species_id, TRY_CAST(CASE WHEN regexp_full_match(string_split(node.species.url, '/')[-2], '-?[0-9]+') THEN string_split(node.species.url, '/')[-2] END AS BIGINT) AS child_species_id,
              2 AS child_depth, node.evolution_details AS details FROM n2
       UNION ALL
       SELECT id, TRY_CAST(CASE WHEN regexp_full_match(string_split(ps.url, '/')[-2], '-?[0-9]+') THEN string_split(ps.url, '/')[-2] END AS BIGINT), TRY_CAST(CASE WHEN regexp_full_match(string_split(node.species.url, '/')[-2], '-?[0-9]+') THEN string_split(node.species.url, '/')[-2] END AS BIGINT), 3, node.evolution_details FROM n3),
e AS (SELECT DISTINCT parent_species_id AS src, child_species_id AS dst FROM er
      WHERE parent_species_id IS NOT NULL AND child_species_id IS NOT NULL),
p(src, dst, hops) AS (SELECT src, dst, 1 FROM e
                      UNION SELECT p.src, e.dst, p.hops + 1 FROM p JOIN e ON p.dst = e.src WHERE p.hops < 40)
SELECT src AS ancestor_id, dst AS descendant_id, min(hops)::INTEGER AS distance FROM p GROUP BY ALL
