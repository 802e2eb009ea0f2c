-- The calendar.
SELECT
    replace(date_day::VARCHAR, '-', '')::INTEGER AS date_key, date_day,
    year(date_day) AS date_year, quarter(date_day) AS date_quarter, month(date_day) AS date_month,
    monthname(date_day) AS month_name, left(monthname(date_day), 3) AS month_name_short,
    day(date_day) AS day_of_month, isodow(date_day) % 7 AS day_of_week, dayname(date_day) AS day_name,
    isodow(date_day) > 5 AS is_weekend
FROM (SELECT unnest(generate_series(DATE '2018-01-01', DATE '2032-12-27', INTERVAL 1 DAY))::DATE AS date_day)
