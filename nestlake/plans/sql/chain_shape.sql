-- Shape of each evolution chain tree.
WITH n2 AS (SELECT id, chain.species AS ps, unnest(chain.evolves_to) AS node FROM chain_raw),
n3 AS (SELECT id, node.species AS ps, unnest(node.evolves_to) AS node FROM n2),
er AS (SELECT id AS evol_chain_id, TRY_CAST(CASE WHEN regexp_full_match(string_split(ps.url, '/')[-2], '-?[0-9]+') THEN string_split(ps.url, '/')[-2] END AS BIGINT) AS parent_species_id, TRY_CAST(CASE WHEN regexp_full_match(string_split(node.species.url, '/')[-2], '-?[0-9]+') THEN string_split(node.species.url, '/')[-2] END AS BIGINT) AS child_species_id,
              2 AS child_depth, node.evolution_details AS details FROM n2
       UNION ALL
       SELECT id, TRY_CAST(CASE WHEN regexp_full_match(string_split(ps.url, '/')[-2], '-?[0-9]+') THEN string_split(ps.url, '/')[-2] END AS BIGINT), TRY_CAST(CASE WHEN regexp_full_match(string_split(node.species.url, '/')[-2], '-?[0-9]+') THEN string_split(node.species.url, '/')[-2] END AS BIGINT), 3, node.evolution_details FROM n3),
nodes AS (SELECT DISTINCT id AS evol_chain_id, 1 AS depth, TRY_CAST(CASE WHEN regexp_full_match(string_split(chain.species.url, '/')[-2], '-?[0-9]+') THEN string_split(chain.species.url, '/')[-2] END AS BIGINT) AS sid FROM chain_raw
          UNION SELECT DISTINCT evol_chain_id, child_depth, child_species_id FROM er),
kids AS (SELECT evol_chain_id, child_depth - 1 AS depth, parent_species_id AS sid, count(DISTINCT coalesce(child_species_id::VARCHAR, '<null>')) AS k
         FROM er GROUP BY ALL),
pn AS (SELECT n.evol_chain_id, n.depth, coalesce(k.k, 0) AS k FROM nodes n
       LEFT JOIN kids k ON k.evol_chain_id = n.evol_chain_id AND k.depth = n.depth AND k.sid IS NOT DISTINCT FROM n.sid),
shape AS (SELECT evol_chain_id, max(depth) AS max_depth, count(*) AS n_nodes, count(*) FILTER (WHERE k = 0) AS n_leaves,
                 max(k) AS max_children FROM pn GROUP BY evol_chain_id),
rows_ AS (SELECT id AS evol_chain_id, coalesce(bool_or(chain.is_baby), false) AS has_baby, count(*) AS n_rows FROM chain_raw GROUP BY id)
SELECT r.evol_chain_id, s.max_depth::INTEGER AS max_depth, coalesce(s.n_nodes, 0)::BIGINT AS n_nodes,
       coalesce(s.n_leaves, 0)::BIGINT AS n_leaves, coalesce(s.max_children, 0)::BIGINT AS max_children, r.has_baby,
       r.n_rows::BIGINT AS n_rows
FROM rows_ r LEFT JOIN shape s USING (evol_chain_id)
