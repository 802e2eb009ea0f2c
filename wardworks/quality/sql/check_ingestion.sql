-- The gate's counts per load and for the whole table.
SELECT
    if(grouping(loaded_at) = 1, 'table', 'batch') AS check_scope,
    loaded_at,
    count(*) AS row_count,
    count(*) - count(sr_number) AS null_keys,
    count(*) FILTER (trim(sr_number) = '') AS blank_keys,
    CASE WHEN row_count = 0 THEN 'empty' WHEN null_keys > 0 THEN 'null_keys' ELSE 'ok' END AS outcome
FROM raw_requests
GROUP BY ROLLUP (loaded_at)
