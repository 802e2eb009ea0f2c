-- The stored requests after the exports without a null request number are loaded.
WITH batch AS (
    SELECT row_number() OVER (ORDER BY file_name, line_no) AS delivery_id, * EXCLUDE (file_name, line_no)
    FROM ${source_csv_tolerant}
    QUALIFY bool_and(sr_number IS NOT NULL) OVER (PARTITION BY file_name)
)
FROM ${merged_batch}
