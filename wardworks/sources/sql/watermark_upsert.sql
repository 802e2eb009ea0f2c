-- Each dataset's cursor before and after a run.
WITH datasets AS (
    SELECT *, coalesce(nullif(last_run_date, ''), '2026-08-20T00:00:00.000') AS cursor_before
    FROM (SELECT DISTINCT dataset_name FROM api_records) AS served FULL JOIN watermark_control USING (dataset_name)
), fetched AS (
    SELECT dataset_name, count(*) AS records, max(created_date) AS newest
    FROM ${source_json_records} AS records JOIN datasets USING (dataset_name)
    WHERE created_date > cursor_before
    GROUP BY dataset_name
)
SELECT
    dataset_name, cursor_before, coalesce(records, 0) AS fetched_rows,
    coalesce(newest, datasets.last_run_date) AS last_run_date,
    if(records > 0, TIMESTAMP '2027-01-01', updated_at) AS updated_at,
    if(records > 0, if(datasets.last_run_date IS NULL, 'inserted', 'updated'), 'kept') AS upsert_action
FROM datasets LEFT JOIN fetched USING (dataset_name)
