-- The delay of the changes that each load delivered first.
WITH changes AS (
    SELECT loaded_at, coalesce(last_modified_date, created_date) AS changed,
        datediff('hour', date_trunc('hour', changed), date_trunc('hour', loaded_at)) AS hours
    FROM ${stg_requests}
    WHERE sr_number IS NOT NULL AND changed IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sr_number, changed ORDER BY loaded_at) = 1
)
SELECT loaded_at, count(*) AS changes, quantile_cont(hours, 0.5) AS p50_hours, quantile_cont(hours, 0.9) AS p90_hours,
    max(hours) AS max_hours
FROM changes
GROUP BY loaded_at
