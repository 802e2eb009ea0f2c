-- The landed counts of each export and of the upload.
WITH counts AS (
    SELECT file_name AS source_name, 'csv' AS file_format, count(line_no) AS row_count,
        count(line_no) - count(sr_number) AS null_keys
    FROM (SELECT DISTINCT file_name FROM export_lines) AS files
    LEFT JOIN ${source_csv_tolerant} AS landed USING (file_name)
    GROUP BY file_name
    UNION ALL
    SELECT 'upload_requests', 'parquet', count(*), count(*) - count(sr_number) FROM upload_requests
)
SELECT *, CASE WHEN row_count = 0 THEN 'empty' WHEN null_keys > 0 THEN 'null_keys' ELSE 'ok' END AS outcome
FROM counts
