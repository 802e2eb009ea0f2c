-- The cursor of the service request dataset.
SELECT coalesce(nullif(max(last_run_date), ''), '2026-08-20T00:00:00.000')
FROM watermark_control
WHERE dataset_name = 'service_requests'
