-- One row per chain of repeats.
SELECT any_value(sr_number) FILTER (NOT is_repeat) AS first_sr_number, sr_type, street_address,
    min(created_date) AS started_at, max(created_date) AS last_request_at, count(*) AS requests,
    count(*) FILTER (status = 'OPEN') AS open_requests, max(closed_date) AS last_closed_date
FROM ${episode_members}
GROUP BY sr_type, street_address, episode_no
