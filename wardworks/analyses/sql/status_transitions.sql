-- Changes of status per service type.
WITH spells AS (
    FROM ${snapshot_requests}
    WINDOW history AS (PARTITION BY sr_number ORDER BY valid_from)
    QUALIFY row_number() OVER history = 1 OR status IS DISTINCT FROM lag(status) OVER history
), changes AS (
    SELECT sr_number, sr_type, lag(status) OVER history AS from_status, status AS to_status,
        valid_from::DATE - lag(valid_from::DATE) OVER history AS wait
    FROM spells
    WINDOW history AS (PARTITION BY sr_number ORDER BY valid_from)
)
SELECT sr_type, from_status, to_status, count(*) AS transitions, count(DISTINCT sr_number) AS requests,
    avg(wait) AS mean_wait_days, max(wait) AS max_wait_days
FROM changes
WHERE wait IS NOT NULL
GROUP BY ALL
