-- The open requests per department and type.
SELECT owner_department, sr_type, count(*) AS open_requests, count(*) FILTER (is_duplicate) AS flagged_duplicates,
    min(created_date) AS oldest_created
FROM ${latest_requests}
WHERE status = 'OPEN'
GROUP BY ALL
