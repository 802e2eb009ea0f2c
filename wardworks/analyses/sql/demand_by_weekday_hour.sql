-- Requests per channel, weekday and hour.
SELECT
    origin, dayofweek(created_date)::INTEGER AS day_of_week, hour(created_date)::INTEGER AS hour_of_day,
    isodow(created_date) > 5 AS is_weekend, count(*) AS requests,
    count(*) / sum(count(*)) OVER (PARTITION BY origin) AS share_of_origin,
    count(*) FILTER (
        created_hour <> hour(created_date) OR created_day_of_week <> dayofweek(created_date) + 1
        OR created_month <> month(created_date)
    ) AS mismatched_requests
FROM ${latest_requests}
WHERE created_date IS NOT NULL
GROUP BY origin, day_of_week, hour_of_day, is_weekend
