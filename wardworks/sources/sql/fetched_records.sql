-- The service requests that the API has after the cursor.
FROM ${source_json_records}
WHERE dataset_name = 'service_requests' AND created_date > ${stored_cursor}
