-- Top-level keys of valid bodies unknown to the raw schema of their kind.
WITH log AS (SELECT DISTINCT * FROM api_responses),
checked AS (
    SELECT *, CASE
        WHEN status <> 200 THEN NULL
        WHEN body IS NULL OR trim(body, ' 	
') = '' THEN 'empty'
        WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'not_json'
        WHEN NOT list_contains(json_keys(body), 'id') THEN 'no_id'
        WHEN json_type(body, '$.id') NOT IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN 'bad_id'
        WHEN TRY_CAST(json_extract_string(body, '$.id') AS BIGINT) IS DISTINCT FROM resource_id THEN 'id_mismatch'
        END AS problem
    FROM log),
keys AS (SELECT DISTINCT response_id, kind, fetched_at, unnest(json_keys(body)) AS field
         FROM checked WHERE status = 200 AND problem IS NULL),
known AS (SELECT 'creature' AS kind, unnest(['id','name','order','weight','height','is_default','location_area_encounters',
                 'base_experience','species','abilities','forms','game_indices','held_items','moves','past_types','stats','types']) AS field
          UNION ALL SELECT 'type', unnest(['id','name','damage_relations'])
          UNION ALL SELECT 'evolution-trigger', unnest(['id','name','names'])
          UNION ALL SELECT 'evolution-chain', unnest(['id','baby_trigger_item','chain']))
SELECT k.kind, k.field, count(*)::BIGINT AS n_bodies, min(fetched_at) AS first_seen
FROM keys k ANTI JOIN known USING (kind, field)
GROUP BY k.kind, k.field
