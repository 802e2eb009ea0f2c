-- The Kaplan-Meier share still open per service type and horizon.
WITH waits AS (
    SELECT sr_type, coalesce(closed_date::DATE, ${report_day}) - created_date::DATE AS days,
        count(closed_date) AS closings, count(*) AS requests
    FROM ${latest_requests}
    WHERE sr_type IS NOT NULL AND days >= 0
    GROUP BY ALL
), steps AS (
    SELECT *, unnest([1, 7, 30, 90, 365]) AS horizon_days, (
        SELECT sum(requests) FROM waits AS longer WHERE longer.sr_type = waits.sr_type AND longer.days >= waits.days
    ) AS exposed
    FROM waits
)
SELECT
    sr_type, horizon_days,
    sum(if(days <= horizon_days, closings, 0))::BIGINT AS closed_by_then,
    sum(if(days > horizon_days, requests, 0))::BIGINT AS at_risk,
    product(if(days <= horizon_days, 1 - closings / exposed, 1)) AS still_open
FROM steps
GROUP BY ALL
