-- Chain nodes at depths 1-3 with the parent's species id.
WITH n2 AS (SELECT id, chain.species AS ps, unnest(chain.evolves_to) AS node FROM chain_raw),
n3 AS (SELECT id, node.species AS ps, unnest(node.evolves_to) AS node FROM n2)
SELECT id AS evol_chain_id, 1 AS depth, TRY_CAST(CASE WHEN regexp_full_match(string_split(chain.species.url, '/')[-2], '-?[0-9]+') THEN string_split(chain.species.url, '/')[-2] END AS BIGINT) AS species_id, NULL::BIGINT AS parent_species_id FROM chain_raw
UNION ALL SELECT id, 2, TRY_CAST(CASE WHEN regexp_full_match(string_split(node.species.url, '/')[-2], '-?[0-9]+') THEN string_split(node.species.url, '/')[-2] END AS BIGINT), TRY_CAST(CASE WHEN regexp_full_match(string_split(ps.url, '/')[-2], '-?[0-9]+') THEN string_split(ps.url, '/')[-2] END AS BIGINT) FROM n2
UNION ALL SELECT id, 3, TRY_CAST(CASE WHEN regexp_full_match(string_split(node.species.url, '/')[-2], '-?[0-9]+') THEN string_split(node.species.url, '/')[-2] END AS BIGINT), TRY_CAST(CASE WHEN regexp_full_match(string_split(ps.url, '/')[-2], '-?[0-9]+') THEN string_split(ps.url, '/')[-2] END AS BIGINT) FROM n3
