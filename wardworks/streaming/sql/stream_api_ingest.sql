-- The records per dataset and outcome.
SELECT
    api_records.dataset_name,
    CASE WHEN parsed.record_id IS NULL THEN 'malformed' WHEN sr_number IS NULL THEN 'keyless' ELSE 'loaded' END
        AS outcome,
    count(*) AS records, min(created_date) AS min_created, max(created_date) AS max_created
FROM api_records LEFT JOIN ${source_json_records} AS parsed USING (record_id)
GROUP BY ALL
