-- The calendar with each day's created and closed requests.
WITH requests AS (FROM ${latest_requests})
SELECT
    *,
    (SELECT count(*) FROM requests WHERE created_date::DATE = date_day) AS created_requests,
    (SELECT count(*) FROM requests WHERE closed_date::DATE = date_day) AS closed_requests
FROM ${dim_date}
