-- The requests that went from closed back to open.
WITH history AS (
    FROM ${snapshot_requests}
), reopenings AS (
    SELECT sr_number, valid_from, lag(closed_date) OVER stated AS closed_before
    FROM history
    WHERE status <> ''
    WINDOW stated AS (PARTITION BY sr_number ORDER BY valid_from)
    QUALIFY status = 'OPEN' AND lag(status) OVER stated IN ('COMPLETED', 'CANCELED')
)
SELECT sr_number, sr_type, count(*) AS reopenings,
    first(closed_before ORDER BY reopenings.valid_from) AS first_closed_date,
    min(reopenings.valid_from) AS first_reopened_at, max(reopenings.valid_from) AS last_reopened_at,
    status AS current_status
FROM reopenings JOIN history USING (sr_number)
WHERE valid_to IS NULL
GROUP BY ALL
