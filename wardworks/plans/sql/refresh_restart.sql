-- Each request's trail after one undisturbed daily run.
WITH batch AS (
    FROM ${accepted_records}
), appended AS (
    FROM raw_requests
    UNION ALL BY NAME
    SELECT TIMESTAMP 'infinity' AS loaded_at, * FROM batch
), merged AS (
    WITH raw_requests AS (FROM appended)
    FROM ${latest_requests}
)
SELECT
    sr_number, merged.status, merged.last_modified_date, merged.deliveries AS raw_deliveries,
    if(
        stored.sr_number IS NOT NULL AND (stored.status, stored.closed_date, stored.last_modified_date)
            IS DISTINCT FROM (merged.status, merged.closed_date, merged.last_modified_date),
        2, 1
    )::BIGINT AS history_versions,
    coalesce((SELECT max(created_date) FROM batch), ${stored_cursor}) AS stored_cursor
FROM merged LEFT JOIN ${latest_requests} AS stored USING (sr_number)
