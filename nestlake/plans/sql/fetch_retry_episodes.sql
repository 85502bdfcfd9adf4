-- Per kind and hour: resources whose first failure (429 or 5xx) in the hour was later followed by a
-- usable body, with the requests and seconds until then.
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
lines AS (
    SELECT kind, resource_id, response_id, fetched_at,
           status = 200 AND problem IS NULL AS ok,
           status = 429 OR status BETWEEN 500 AND 599 AS failed,
           row_number() OVER (PARTITION BY kind, resource_id ORDER BY fetched_at, response_id) AS ordinal
    FROM checked WHERE fetched_at IS NOT NULL),
episodes AS (
    SELECT kind, resource_id, date_trunc('hour', fetched_at) AS hour, min(ordinal) AS ordinal, min(fetched_at) AS failed_at
    FROM lines WHERE failed GROUP BY ALL),
recovery AS (
    SELECT e.kind, e.resource_id, e.hour, e.ordinal, e.failed_at,
           min(l.ordinal) AS rec_ordinal, arg_min(l.fetched_at, l.ordinal) AS rec_at
    FROM episodes e LEFT JOIN lines l
      ON l.kind IS NOT DISTINCT FROM e.kind AND l.resource_id IS NOT DISTINCT FROM e.resource_id
     AND l.ok AND l.ordinal > e.ordinal
    GROUP BY ALL)
SELECT kind, hour, count(*) AS failed_resources, count(rec_ordinal) AS recovered,
       count(*) - count(rec_ordinal) AS unrecovered,
       avg(rec_ordinal - ordinal) AS avg_retries, max(rec_ordinal - ordinal) AS max_retries,
       avg((epoch_us(rec_at) - epoch_us(failed_at)) / 1000000.0) AS avg_seconds,
       max((epoch_us(rec_at) - epoch_us(failed_at)) / 1000000.0) AS max_seconds
FROM recovery GROUP BY kind, hour
