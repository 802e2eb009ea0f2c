-- The API's requests behind the cursor that the warehouse lacks or has in an older state.
WITH stored AS (
    SELECT sr_number, status AS stored_status, coalesce(last_modified_date, created_date) AS stored_changed_at
    FROM ${latest_requests}
), served AS (
    WITH raw_requests AS (
        SELECT record_id AS delivery_id, NULL::TIMESTAMP AS loaded_at, * EXCLUDE (record_id, dataset_name)
        FROM ${source_json_records}
        WHERE dataset_name = 'service_requests' AND (created_date > ${stored_cursor}) IS NOT TRUE
    )
    SELECT sr_number, delivery_id AS record_id, status AS source_status,
        coalesce(last_modified_date, created_date) AS source_changed_at
    FROM ${latest_requests}
)
SELECT sr_number, if(stored.sr_number IS NULL, 'never_loaded', 'outdated') AS finding,
    record_id, source_status, source_changed_at, stored_status, stored_changed_at
FROM served LEFT JOIN stored USING (sr_number)
WHERE stored.sr_number IS NULL OR source_changed_at > coalesce(stored_changed_at, '-infinity')
