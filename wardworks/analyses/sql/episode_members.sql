-- The flagged requests, each with the number of its episode at its type and address.
SELECT flagged.*, status, closed_date, ward_id, is_duplicate,
    count(*) FILTER (NOT is_repeat) OVER (
        PARTITION BY flagged.sr_type, flagged.street_address ORDER BY flagged.created_date, sr_number
    ) AS episode_no
FROM ${window_repeat_flag} AS flagged JOIN ${latest_requests} AS request USING (sr_number)
