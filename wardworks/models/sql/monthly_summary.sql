-- The current requests per creation month and department.
SELECT
    date_trunc('month', created_date)::DATE AS month_start,
    owner_department,
    count(*) AS requests,
    count(*) FILTER (status = 'OPEN') AS open_requests,
    count(*) FILTER (status = 'COMPLETED') AS completed_requests,
    count(*) FILTER (status = 'CANCELED') AS canceled_requests,
    count(*) FILTER (is_duplicate) AS duplicate_requests,
    coalesce(sum(resolution_time_hours) FILTER (status = 'COMPLETED'), 0)::BIGINT AS resolution_hours
FROM ${mapped_requests}
GROUP BY ALL
