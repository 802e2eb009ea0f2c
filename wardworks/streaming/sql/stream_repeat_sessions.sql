-- The runs of two or more distinct complaints.
WITH events AS (
    FROM (SELECT DISTINCT sr_number, sr_type, street_address, created_date FROM ${stg_requests})
    WHERE COLUMNS(*) IS NOT NULL
), gaps AS (
    SELECT *, created_date::DATE
        - lag(created_date::DATE) OVER (PARTITION BY sr_type, street_address ORDER BY created_date) AS gap
    FROM events
), numbered AS (
    SELECT *, count(*) FILTER (gap > 3) OVER (PARTITION BY sr_type, street_address ORDER BY created_date) AS session_no
    FROM gaps
)
SELECT sr_type, street_address, min(created_date) AS started_at, max(created_date) AS last_request_at,
    count(*) AS session_events
FROM numbered
GROUP BY sr_type, street_address, session_no
HAVING session_events > 1
