-- The stored requests after `batch`, whose greater `delivery_id` wins ties, is loaded.
WITH known AS (
    SELECT sr_number FROM ${latest_requests}
), appended AS (
    FROM raw_requests
    UNION ALL BY NAME
    SELECT TIMESTAMP 'infinity' AS loaded_at, * FROM batch
), merged AS (
    WITH raw_requests AS (FROM appended)
    FROM ${stored_requests}
)
SELECT * EXCLUDE (loaded_at),
    CASE WHEN isfinite(loaded_at) THEN 'kept' WHEN sr_number IN (FROM known) THEN 'updated' ELSE 'inserted' END
        AS merge_action
FROM merged
