-- Chain roots and their condition sets.
WITH r AS (SELECT id, chain, baby_trigger_item, unnest(CASE WHEN len(chain.evolution_details) > 0 THEN chain.evolution_details ELSE [NULL] END) AS det FROM chain_raw)
SELECT DISTINCT id AS evol_chain_id, TRY_CAST(CASE WHEN regexp_full_match(string_split(chain.species.url, '/')[-2], '-?[0-9]+') THEN string_split(chain.species.url, '/')[-2] END AS BIGINT) AS species_id, chain.is_baby AS is_baby,
       baby_trigger_item.name AS baby_trigger_item, TRY_CAST(CASE WHEN regexp_full_match(string_split(baby_trigger_item.url, '/')[-2], '-?[0-9]+') THEN string_split(baby_trigger_item.url, '/')[-2] END AS BIGINT) AS baby_trigger_item_id,
       det AS evolution_details, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS dtinsert
FROM r
