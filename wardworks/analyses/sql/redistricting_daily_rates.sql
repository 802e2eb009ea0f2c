-- Each ward's demand in the 365 days before and after the new map.
WITH timed AS (
    SELECT ward_id, created_date,
        (SELECT effective_from FROM ward_map_versions WHERE map_version = '2023_MAP') AS change
    FROM ${latest_requests}
    WHERE ward_id IS NOT NULL
), counts AS (
    SELECT ward_id, count(*) FILTER (created_date < change) AS before_requests,
        count(*) FILTER (created_date >= change) AS after_requests
    FROM timed
    WHERE created_date >= change - INTERVAL 365 DAY AND created_date < change + INTERVAL 365 DAY
    GROUP BY ward_id
)
SELECT *, before_requests / 365 AS before_per_day, after_requests / 365 AS after_per_day,
    after_requests / nullif(before_requests, 0)
        / nullif(sum(after_requests) OVER () / nullif(sum(before_requests) OVER (), 0), 0) AS relative_growth
FROM counts
