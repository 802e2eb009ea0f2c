-- Each request with its predecessor of the same type and address.
SELECT
    sr_number, sr_type, street_address, created_date,
    lag(sr_number) OVER complaint AS prev_sr_number,
    lag(created_date) OVER complaint AS prev_created_date,
    created_date::DATE - prev_created_date::DATE AS gap_days,
    (gap_days <= 3) IS TRUE AS is_repeat
FROM ${latest_requests}
WHERE sr_type IS NOT NULL AND street_address IS NOT NULL AND created_date IS NOT NULL
WINDOW complaint AS (PARTITION BY sr_type, street_address ORDER BY created_date, sr_number)
