-- Requests per creation year and the reason why they have a map or not.
SELECT
    year(created_date)::INTEGER AS created_year,
    CASE
        WHEN created_date IS NULL THEN 'no_date'
        WHEN ward_id IS NULL THEN 'no_ward'
        WHEN holding = 1 THEN 'mapped'
        WHEN holding > 1 THEN 'overlap'
        WHEN started = 0 THEN 'before_first_map'
        ELSE 'gap'
    END AS coverage,
    count(*) AS requests, min(created_date) AS first_created, max(created_date) AS last_created
FROM (
    SELECT sr_number, ward_id, created_date, count(map_version) AS started,
        count(map_version) FILTER (created_date <= coalesce(effective_to, 'infinity')) AS holding
    FROM ${latest_requests} LEFT JOIN ward_map_versions ON effective_from <= created_date
    GROUP BY ALL
)
GROUP BY ALL
