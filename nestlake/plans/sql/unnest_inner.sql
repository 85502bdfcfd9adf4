-- Children of chain roots.
SELECT id AS evol_chain_id, TRY_CAST(CASE WHEN regexp_full_match(string_split(n.species.url, '/')[-2], '-?[0-9]+') THEN string_split(n.species.url, '/')[-2] END AS BIGINT) AS species_id FROM (SELECT id, unnest(chain.evolves_to) AS n FROM chain_raw)
