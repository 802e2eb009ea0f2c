-- Volume and reach at four levels of detail.
SELECT
    (3 - grouping(created_year) - grouping(owner_department) - grouping(sr_type))::INTEGER AS detail_level,
    created_year, owner_department, sr_type, count(*) AS requests,
    count(*) FILTER (status = 'COMPLETED') AS completed_requests,
    count(*) FILTER (is_duplicate) AS duplicate_requests,
    count(DISTINCT nullif(street_address, '')) AS addresses
FROM (SELECT *, year(created_date)::INTEGER AS created_year FROM ${latest_requests})
GROUP BY ROLLUP (created_year, owner_department, sr_type)
