-- The days with over three times the mean of the 28 days before.
WITH daily AS (
    SELECT sr_type, created_date::DATE AS date_day, count(*) AS requests, count(DISTINCT ward_id) AS wards
    FROM ${latest_requests}
    WHERE sr_type IS NOT NULL AND created_date IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT coalesce(sum(requests), 0)::BIGINT FROM daily AS earlier
        WHERE earlier.sr_type = daily.sr_type AND daily.date_day - earlier.date_day BETWEEN 1 AND 28
    ) AS prior_requests
    FROM daily
    WHERE requests >= 5
)
SELECT sr_type, date_day, requests, prior_requests, 28 * requests / nullif(prior_requests, 0) AS surge_ratio, wards
FROM compared
WHERE 28 * requests > 3 * prior_requests
