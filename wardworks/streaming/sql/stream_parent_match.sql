-- Children created within 30 days after their parents.
WITH staged AS (FROM ${stg_requests})
SELECT DISTINCT child.sr_number, child.parent_sr_number, child.created_date, parent.created_date AS parent_created_date,
    (epoch_us(child.created_date) - epoch_us(parent.created_date)) // 1000000 AS lag_seconds
FROM staged AS child JOIN staged AS parent ON parent.sr_number = child.parent_sr_number
WHERE child.sr_number <> parent.sr_number
    AND child.created_date BETWEEN parent.created_date AND parent.created_date + INTERVAL 30 DAY
