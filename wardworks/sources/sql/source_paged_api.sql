-- The fetched records with their places among the pages.
SELECT
    record_id,
    row_number() OVER (ORDER BY created_date, sr_number NULLS LAST, record_id) AS fetch_position,
    (fetch_position - 1) // 50000 * 50000 AS page_offset,
    sr_number, created_date, status
FROM ${fetched_records}
