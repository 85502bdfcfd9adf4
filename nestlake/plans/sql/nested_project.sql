-- Species link fields per creature row.
SELECT id, species.name AS species_name, species.url AS species_url FROM creature_raw
