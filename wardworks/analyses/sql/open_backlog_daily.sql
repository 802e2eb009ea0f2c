-- Each department's openings, closings and backlog per day.
WITH spans AS (
    SELECT owner_department, created_date::DATE AS opens,
        if(closed_date < created_date, created_date, closed_date)::DATE AS closes
    FROM ${latest_requests}
    WHERE created_date IS NOT NULL
), days AS (
    SELECT owner_department,
        unnest(generate_series(DATE '2018-01-01', least(${report_day}, DATE '2032-12-27'), INTERVAL 1 DAY))::DATE
            AS date_day
    FROM (SELECT DISTINCT owner_department FROM spans)
)
SELECT days.owner_department, date_day, count(*) FILTER (opens = date_day) AS opened,
    count(*) FILTER (closes = date_day) AS closed, count(opens) FILTER (closes IS NULL OR closes > date_day) AS backlog
FROM days LEFT JOIN spans ON spans.owner_department IS NOT DISTINCT FROM days.owner_department AND opens <= date_day
GROUP BY ALL
