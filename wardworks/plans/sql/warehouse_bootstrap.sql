-- The stored requests after the exports, and then the records after the default cursor, fill an empty warehouse.
WITH exported AS (
    SELECT row_number() OVER (ORDER BY file_name, line_no) AS delivery_id, TIMESTAMP 'epoch' AS loaded_at,
        * EXCLUDE (file_name, line_no)
    FROM ${source_csv_tolerant}
    QUALIFY bool_and(sr_number IS NOT NULL) OVER (PARTITION BY file_name)
), no_cursors AS (
    FROM watermark_control LIMIT 0
)
FROM (
    WITH raw_requests AS (FROM exported), watermark_control AS (FROM no_cursors)
    SELECT merged.* EXCLUDE (merge_action), if(merge_action = 'kept', 1, 2) AS written_by_run, history_versions
    FROM ${refresh_incremental} AS merged JOIN ${refresh_restart} USING (sr_number)
)
