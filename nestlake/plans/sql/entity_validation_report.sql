-- Rule violations per creature row identity and rule.
WITH v AS (
    SELECT id, dtinsert, 'null_name' AS rule FROM creature_raw WHERE name IS NULL
    UNION ALL SELECT id, dtinsert, 'name_not_slug' FROM creature_raw WHERE regexp_matches(name, '[^a-z0-9-]')
    UNION ALL SELECT id, dtinsert, 'null_height' FROM creature_raw WHERE height IS NULL
    UNION ALL SELECT id, dtinsert, 'nonpositive_height' FROM creature_raw WHERE height <= 0
    UNION ALL SELECT id, dtinsert, 'bad_stats' FROM creature_raw
        WHERE stats IS NULL OR len(list_distinct(list_filter(list_transform(stats, lambda s: s.stat.name), lambda n: n IS NOT NULL))) <> 6
    UNION ALL SELECT id, dtinsert, 'no_types' FROM creature_raw WHERE types IS NULL OR len(types) = 0
    UNION ALL SELECT id, dtinsert, 'repeated_move' FROM creature_raw
        WHERE len(list_filter(list_transform(moves, lambda m: m.move.name), lambda n: n IS NOT NULL))
           <> len(list_distinct(list_filter(list_transform(moves, lambda m: m.move.name), lambda n: n IS NOT NULL)))
    UNION ALL SELECT id, dtinsert, 'bad_species_url' FROM creature_raw WHERE TRY_CAST(CASE WHEN regexp_full_match(string_split(species.url, '/')[-2], '-?[0-9]+') THEN string_split(species.url, '/')[-2] END AS BIGINT) IS NULL)
SELECT id, dtinsert, rule, count(*)::BIGINT AS n_rows FROM v GROUP BY ALL
