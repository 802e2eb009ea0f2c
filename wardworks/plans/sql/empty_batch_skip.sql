-- The log of two daily runs.
WITH accepted AS (
    FROM ${accepted_records}
), totals AS (
    SELECT
        ${stored_cursor} AS first_cursor,
        (SELECT count(*) FROM ${fetched_records}) AS fetched,
        (SELECT max(created_date) FROM accepted) AS newest,
        count(*) AS raw_rows,
        count(DISTINCT nullif(trim(sr_number), '')) AS fact_rows
    FROM (SELECT sr_number FROM raw_requests UNION ALL SELECT sr_number FROM accepted)
)
SELECT
    run_no,
    if(run_no = 1, first_cursor, coalesce(newest, first_cursor)) AS cursor_before,
    if(run_no = 2 AND newest IS NOT NULL, 0, fetched) AS fetched_rows,
    CASE WHEN fetched_rows = 0 THEN 'skipped' WHEN newest IS NULL THEN 'refused' ELSE 'loaded' END AS outcome,
    coalesce(newest, first_cursor) AS cursor_after,
    raw_rows, fact_rows
FROM (SELECT unnest([1, 2]) AS run_no, * FROM totals)
