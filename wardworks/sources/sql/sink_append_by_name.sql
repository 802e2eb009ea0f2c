-- The three batches under one set of columns.
SELECT 'api' AS source_name, * EXCLUDE (record_id, dataset_name) FROM ${source_json_records}
UNION ALL BY NAME
SELECT 'csv' AS source_name, * EXCLUDE (file_name, line_no) FROM ${source_csv_tolerant}
UNION ALL BY NAME
SELECT 'upload' AS source_name, * FROM ${upload_as_text}
