-- The requests delivered more than once.
SELECT request AS sr_number, count(*) AS deliveries, count(DISTINCT loaded_at) AS batches,
    count(DISTINCT content) AS distinct_contents, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM (
    SELECT trim(sr_number) AS request, loaded_at, list_value(*COLUMNS(* EXCLUDE (delivery_id, loaded_at))) AS content
    FROM raw_requests
)
WHERE request <> ''
GROUP BY request
HAVING deliveries > 1
