-- Link targets seen under more than one name.
WITH links AS (
    SELECT 'creature_raw' AS source_table, 'species' AS path, "species".name AS name, "species".url AS url FROM creature_raw WHERE "species" IS NOT NULL
    UNION ALL SELECT 'creature_raw' AS source_table, 'abilities[].ability' AS path, u1."ability".name AS name, u1."ability".url AS url FROM (SELECT unnest("abilities") AS u1 FROM creature_raw) WHERE u1."ability" IS NOT NULL
    UNION ALL SELECT 'creature_raw' AS source_table, 'forms[]' AS path, u2.name AS name, u2.url AS url FROM (SELECT unnest("forms") AS u2 FROM creature_raw) WHERE u2 IS NOT NULL
    UNION ALL SELECT 'creature_raw' AS source_table, 'game_indices[].version' AS path, u3."version".name AS name, u3."version".url AS url FROM (SELECT unnest("game_indices") AS u3 FROM creature_raw) WHERE u3."version" IS NOT NULL
    UNION ALL SELECT 'creature_raw' AS source_table, 'held_items[].item' AS path, u4."item".name AS name, u4."item".url AS url FROM (SELECT unnest("held_items") AS u4 FROM creature_raw) WHERE u4."item" IS NOT NULL
    UNION ALL SELECT 'creature_raw' AS source_table, 'moves[].move' AS path, u5."move".name AS name, u5."move".url AS url FROM (SELECT unnest("moves") AS u5 FROM creature_raw) WHERE u5."move" IS NOT NULL
    UNION ALL SELECT 'creature_raw' AS source_table, 'moves[].version_group_details[].move_learn_method' AS path, u6."move_learn_method".name AS name, u6."move_learn_method".url AS url FROM (SELECT unnest(u5."version_group_details") AS u6 FROM (SELECT unnest("moves") AS u5 FROM creature_raw)) WHERE u6."move_learn_method" IS NOT NULL
    UNION ALL SELECT 'creature_raw' AS source_table, 'moves[].version_group_details[].version_group' AS path, u6."version_group".name AS name, u6."version_group".url AS url FROM (SELECT unnest(u5."version_group_details") AS u6 FROM (SELECT unnest("moves") AS u5 FROM creature_raw)) WHERE u6."version_group" IS NOT NULL
    UNION ALL SELECT 'creature_raw' AS source_table, 'past_types[].generation' AS path, u7."generation".name AS name, u7."generation".url AS url FROM (SELECT unnest("past_types") AS u7 FROM creature_raw) WHERE u7."generation" IS NOT NULL
    UNION ALL SELECT 'creature_raw' AS source_table, 'past_types[].types[].type' AS path, u8."type".name AS name, u8."type".url AS url FROM (SELECT unnest(u7."types") AS u8 FROM (SELECT unnest("past_types") AS u7 FROM creature_raw)) WHERE u8."type" IS NOT NULL
    UNION ALL SELECT 'creature_raw' AS source_table, 'stats[].stat' AS path, u9."stat".name AS name, u9."stat".url AS url FROM (SELECT unnest("stats") AS u9 FROM creature_raw) WHERE u9."stat" IS NOT NULL
    UNION ALL SELECT 'creature_raw' AS source_table, 'types[].type' AS path, u10."type".name AS name, u10."type".url AS url FROM (SELECT unnest("types") AS u10 FROM creature_raw) WHERE u10."type" IS NOT NULL
    UNION ALL SELECT 'chain_raw' AS source_table, 'baby_trigger_item' AS path, "baby_trigger_item".name AS name, "baby_trigger_item".url AS url FROM chain_raw WHERE "baby_trigger_item" IS NOT NULL
    UNION ALL SELECT 'chain_raw' AS source_table, 'chain.species' AS path, "chain"."species".name AS name, "chain"."species".url AS url FROM chain_raw WHERE "chain"."species" IS NOT NULL
    UNION ALL SELECT 'chain_raw' AS source_table, 'chain.evolution_details[].held_item' AS path, u11."held_item".name AS name, u11."held_item".url AS url FROM (SELECT unnest("chain"."evolution_details") AS u11 FROM chain_raw) WHERE u11."held_item" IS NOT NULL
    UNION ALL SELECT 'chain_raw' AS source_table, 'chain.evolution_details[].item' AS path, u11."item".name AS name, u11."item".url AS url FROM (SELECT unnest("chain"."evolution_details") AS u11 FROM chain_raw) WHERE u11."item" IS NOT NULL
    UNION ALL SELECT 'chain_raw' AS source_table, 'chain.evolution_details[].known_move' AS path, u11."known_move".name AS name, u11."known_move".url AS url FROM (SELECT unnest("chain"."evolution_details") AS u11 FROM chain_raw) WHERE u11."known_move" IS NOT NULL
    UNION ALL SELECT 'chain_raw' AS source_table, 'chain.evolution_details[].known_move_type' AS path, u11."known_move_type".name AS name, u11."known_move_type".url AS url FROM (SELECT unnest("chain"."evolution_details") AS u11 FROM chain_raw) WHERE u11."known_move_type" IS NOT NULL
    UNION ALL SELECT 'chain_raw' AS source_table, 'chain.evolution_details[].location' AS path, u11."location".name AS name, u11."location".url AS url FROM (SELECT unnest("chain"."evolution_details") AS u11 FROM chain_raw) WHERE u11."location" IS NOT NULL
    UNION ALL SELECT 'chain_raw' AS source_table, 'chain.evolution_details[].party_species' AS path, u11."party_species".name AS name, u11."party_species".url AS url FROM (SELECT unnest("chain"."evolution_details") AS u11 FROM chain_raw) WHERE u11."party_species" IS NOT NULL
    UNION ALL SELECT 'chain_raw' AS source_table, 'chain.evolution_details[].party_type' AS path, u11."party_type".name AS name, u11."party_type".url AS url FROM (SELECT unnest("chain"."evolution_details") AS u11 FROM chain_raw) WHERE u11."party_type" IS NOT NULL
    UNION ALL SELECT 'chain_raw' AS source_table, 'chain.evolution_details[].trade_species' AS path, u11."trade_species".name AS name, u11."trade_species".url AS url FROM (SELECT unnest("chain"."evolution_details") AS u11 FROM chain_raw) WHERE u11."trade_species" IS NOT NULL
    UNION ALL SELECT 'chain_raw' AS source_table, 'chain.evolution_details[].trigger' AS path, u11."trigger".name AS name, u11."trigger".url AS url FROM (SELECT unnest("chain"."evolution_details") AS u11 FROM chain_raw) WHERE u11."trigger" IS NOT NULL
    UNION ALL SELECT 'chain_raw' AS source_table, 'chain.evolves_to[].species' AS path, u12."species".name AS name, u12."species".url AS url FROM (SELECT unnest("chain"."evolves_to") AS u12 FROM chain_raw) WHERE u12."species" IS NOT NULL
    UNION ALL SELECT 'chain_raw' AS source_table, 'chain.evolves_to[].evolution_details[].held_item' AS path, u13."held_item".name AS name, u13."held_item".url AS url FROM (SELECT unnest(u12."evolution_details") AS u13 FROM (SELECT unnest("chain"."evolves_to") AS u12 FROM chain_raw)) WHERE u13."held_item" IS NOT NULL
    UNION ALL SELECT 'chain_raw' AS source_table, 'chain.evolves_to[].evolution_details[].item' AS path, u13."item".name AS name, u13."item".url AS url FROM (SELECT unnest(u12."evolution_details") AS u13 FROM (SELECT unnest("chain"."evolves_to") AS u12 FROM chain_raw)) WHERE u13."item" IS NOT NULL
    UNION ALL SELECT 'chain_raw' AS source_table, 'chain.evolves_to[].evolution_details[].known_move' AS path, u13."known_move".name AS name, u13."known_move".url AS url FROM (SELECT unnest(u12."evolution_details") AS u13 FROM (SELECT unnest("chain"."evolves_to") AS u12 FROM chain_raw)) WHERE u13."known_move" IS NOT NULL
    UNION ALL SELECT 'chain_raw' AS source_table, 'chain.evolves_to[].evolution_details[].known_move_type' AS path, u13."known_move_type".name AS name, u13."known_move_type".url AS url FROM (SELECT unnest(u12."evolution_details") AS u13 FROM (SELECT unnest("chain"."evolves_to") AS u12 FROM chain_raw)) WHERE u13."known_move_type" IS NOT NULL
    UNION ALL SELECT 'chain_raw' AS source_table, 'chain.evolves_to[].evolution_details[].location' AS path, u13."location".name AS name, u13."location".url AS url FROM (SELECT unnest(u12."evolution_details") AS u13 FROM (SELECT unnest("chain"."evolves_to") AS u12 FROM chain_raw)) WHERE u13."location" IS NOT NULL
    UNION ALL SELECT 'chain_raw' AS source_table, 'chain.evolves_to[].evolution_details[].party_species' AS path, u13."party_species".name AS name, u13."party_species".url AS url FROM (SELECT unnest(u12."evolution_details") AS u13 FROM (SELECT unnest("chain"."evolves_to") AS u12 FROM chain_raw)) WHERE u13."party_species" IS NOT NULL
    UNION ALL SELECT 'chain_raw' AS source_table, 'chain.evolves_to[].evolution_details[].party_type' AS path, u13."party_type".name AS name, u13."party_type".url AS url FROM (SELECT unnest(u12."evolution_details") AS u13 FROM (SELECT unnest("chain"."evolves_to") AS u12 FROM chain_raw)) WHERE u13."party_type" IS NOT NULL
    UNION ALL SELECT 'chain_raw' AS source_table, 'chain.evolves_to[].evolution_details[].trade_species' AS path, u13."trade_species".name AS name, u13."trade_species".url AS url FROM (SELECT unnest(u12."evolution_details") AS u13 FROM (SELECT unnest("chain"."evolves_to") AS u12 FROM chain_raw)) WHERE u13."trade_species" IS NOT NULL
    UNION ALL SELECT 'chain_raw' AS source_table, 'chain.evolves_to[].evolution_details[].trigger' AS path, u13."trigger".name AS name, u13."trigger".url AS url FROM (SELECT unnest(u12."evolution_details") AS u13 FROM (SELECT unnest("chain"."evolves_to") AS u12 FROM chain_raw)) WHERE u13."trigger" IS NOT NULL
    UNION ALL SELECT 'chain_raw' AS source_table, 'chain.evolves_to[].evolves_to[].species' AS path, u14."species".name AS name, u14."species".url AS url FROM (SELECT unnest(u12."evolves_to") AS u14 FROM (SELECT unnest("chain"."evolves_to") AS u12 FROM chain_raw)) WHERE u14."species" IS NOT NULL
    UNION ALL SELECT 'chain_raw' AS source_table, 'chain.evolves_to[].evolves_to[].evolution_details[].held_item' AS path, u15."held_item".name AS name, u15."held_item".url AS url FROM (SELECT unnest(u14."evolution_details") AS u15 FROM (SELECT unnest(u12."evolves_to") AS u14 FROM (SELECT unnest("chain"."evolves_to") AS u12 FROM chain_raw))) WHERE u15."held_item" IS NOT NULL
    UNION ALL SELECT 'chain_raw' AS source_table, 'chain.evolves_to[].evolves_to[].evolution_details[].item' AS path, u15."item".name AS name, u15."item".url AS url FROM (SELECT unnest(u14."evolution_details") AS u15 FROM (SELECT unnest(u12."evolves_to") AS u14 FROM (SELECT unnest("chain"."evolves_to") AS u12 FROM chain_raw))) WHERE u15."item" IS NOT NULL
    UNION ALL SELECT 'chain_raw' AS source_table, 'chain.evolves_to[].evolves_to[].evolution_details[].known_move' AS path, u15."known_move".name AS name, u15."known_move".url AS url FROM (SELECT unnest(u14."evolution_details") AS u15 FROM (SELECT unnest(u12."evolves_to") AS u14 FROM (SELECT unnest("chain"."evolves_to") AS u12 FROM chain_raw))) WHERE u15."known_move" IS NOT NULL
    UNION ALL SELECT 'chain_raw' AS source_table, 'chain.evolves_to[].evolves_to[].evolution_details[].known_move_type' AS path, u15."known_move_type".name AS name, u15."known_move_type".url AS url FROM (SELECT unnest(u14."evolution_details") AS u15 FROM (SELECT unnest(u12."evolves_to") AS u14 FROM (SELECT unnest("chain"."evolves_to") AS u12 FROM chain_raw))) WHERE u15."known_move_type" IS NOT NULL
    UNION ALL SELECT 'chain_raw' AS source_table, 'chain.evolves_to[].evolves_to[].evolution_details[].location' AS path, u15."location".name AS name, u15."location".url AS url FROM (SELECT unnest(u14."evolution_details") AS u15 FROM (SELECT unnest(u12."evolves_to") AS u14 FROM (SELECT unnest("chain"."evolves_to") AS u12 FROM chain_raw))) WHERE u15."location" IS NOT NULL
    UNION ALL SELECT 'chain_raw' AS source_table, 'chain.evolves_to[].evolves_to[].evolution_details[].party_species' AS path, u15."party_species".name AS name, u15."party_species".url AS url FROM (SELECT unnest(u14."evolution_details") AS u15 FROM (SELECT unnest(u12."evolves_to") AS u14 FROM (SELECT unnest("chain"."evolves_to") AS u12 FROM chain_raw))) WHERE u15."party_species" IS NOT NULL
    UNION ALL SELECT 'chain_raw' AS source_table, 'chain.evolves_to[].evolves_to[].evolution_details[].party_type' AS path, u15."party_type".name AS name, u15."party_type".url AS url FROM (SELECT unnest(u14."evolution_details") AS u15 FROM (SELECT unnest(u12."evolves_to") AS u14 FROM (SELECT unnest("chain"."evolves_to") AS u12 FROM chain_raw))) WHERE u15."party_type" IS NOT NULL
    UNION ALL SELECT 'chain_raw' AS source_table, 'chain.evolves_to[].evolves_to[].evolution_details[].trade_species' AS path, u15."trade_species".name AS name, u15."trade_species".url AS url FROM (SELECT unnest(u14."evolution_details") AS u15 FROM (SELECT unnest(u12."evolves_to") AS u14 FROM (SELECT unnest("chain"."evolves_to") AS u12 FROM chain_raw))) WHERE u15."trade_species" IS NOT NULL
    UNION ALL SELECT 'chain_raw' AS source_table, 'chain.evolves_to[].evolves_to[].evolution_details[].trigger' AS path, u15."trigger".name AS name, u15."trigger".url AS url FROM (SELECT unnest(u14."evolution_details") AS u15 FROM (SELECT unnest(u12."evolves_to") AS u14 FROM (SELECT unnest("chain"."evolves_to") AS u12 FROM chain_raw))) WHERE u15."trigger" IS NOT NULL
    UNION ALL SELECT 'type_raw' AS source_table, 'damage_relations.double_damage_from[]' AS path, u16.name AS name, u16.url AS url FROM (SELECT unnest("damage_relations"."double_damage_from") AS u16 FROM type_raw) WHERE u16 IS NOT NULL
    UNION ALL SELECT 'type_raw' AS source_table, 'damage_relations.double_damage_to[]' AS path, u17.name AS name, u17.url AS url FROM (SELECT unnest("damage_relations"."double_damage_to") AS u17 FROM type_raw) WHERE u17 IS NOT NULL
    UNION ALL SELECT 'trigger_raw' AS source_table, 'names[].language' AS path, u18."language".name AS name, u18."language".url AS url FROM (SELECT unnest("names") AS u18 FROM trigger_raw) WHERE u18."language" IS NOT NULL),
k AS (SELECT string_split(url, '/')[-3] AS kind, TRY_CAST(CASE WHEN regexp_full_match(string_split(url, '/')[-2], '-?[0-9]+') THEN string_split(url, '/')[-2] END AS BIGINT) AS link_id, name FROM links WHERE TRY_CAST(CASE WHEN regexp_full_match(string_split(url, '/')[-2], '-?[0-9]+') THEN string_split(url, '/')[-2] END AS BIGINT) IS NOT NULL)
SELECT kind, link_id, list_sort(list_distinct(list(name) FILTER (WHERE name IS NOT NULL))) AS names, count(*)::BIGINT AS n
FROM k GROUP BY ALL HAVING count(DISTINCT name) > 1
