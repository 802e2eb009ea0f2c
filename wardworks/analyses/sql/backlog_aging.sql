-- The open requests of each ward and department by age.
SELECT
    ward_id, owner_department, count(*) AS open_requests,
    count(*) FILTER (age < 8) AS age_0_7, count(*) FILTER (age BETWEEN 8 AND 30) AS age_8_30,
    count(*) FILTER (age BETWEEN 31 AND 365) AS age_31_365, count(*) FILTER (age > 365) AS age_over_365,
    first(sr_number ORDER BY created_date, sr_number) AS oldest_sr_number, max(age) AS oldest_age_days
FROM (SELECT *, ${report_day} - created_date::DATE AS age FROM ${latest_requests})
WHERE status = 'OPEN' AND age >= 0
GROUP BY ALL
