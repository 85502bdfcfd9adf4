-- Fetch history per requested resource.
WITH log AS (SELECT DISTINCT * FROM api_responses)
SELECT kind, resource_id, count(*)::BIGINT AS attempts,
       count(*) FILTER (WHERE status = 429 OR status BETWEEN 500 AND 599)::BIGINT AS retries,
       arg_max(status, (fetched_at, response_id)) AS final_status,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       arg_max(status, (fetched_at, response_id)) = 200 AS ok,
       sum(elapsed_ms)::BIGINT AS total_elapsed_ms
FROM log GROUP BY kind, resource_id
