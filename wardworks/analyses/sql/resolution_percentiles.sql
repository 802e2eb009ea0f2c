-- Completion times per service type and year.
SELECT sr_type, year(created_date)::INTEGER AS created_year, count(*) AS requests, avg(hours) AS mean_hours,
    quantile_cont(hours, 0.5) AS p50_hours, quantile_cont(hours, 0.9) AS p90_hours,
    quantile_cont(hours, 0.99) AS p99_hours, max(hours) AS max_hours
FROM ${completions}
GROUP BY ALL
