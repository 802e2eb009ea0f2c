-- The stored requests and the cursor after one daily run by change time.
WITH batch AS (
    SELECT record_id AS delivery_id, * EXCLUDE (record_id, dataset_name)
    FROM ${source_json_records}
    WHERE dataset_name = 'service_requests' AND coalesce(last_modified_date, created_date) > ${stored_cursor}
    QUALIFY bool_and(sr_number IS NOT NULL) OVER ()
)
SELECT *, coalesce((SELECT max(coalesce(last_modified_date, created_date)) FROM batch), ${stored_cursor}) AS stored_cursor
FROM ${merged_batch}
