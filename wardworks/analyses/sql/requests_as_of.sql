-- Each request at a past moment, beside its state now.
WITH history AS (
    SELECT *, count(*) FILTER (valid_from > TIMESTAMP '2025-07-15') OVER (PARTITION BY sr_number) AS later_versions
    FROM ${snapshot_requests}
)
SELECT sr_number, past.sr_type, past.ward_id, past.valid_from, past.status AS status_then,
    past.closed_date AS closed_date_then, now.status AS status_now, now.closed_date AS closed_date_now,
    now.later_versions
FROM history AS past JOIN history AS now USING (sr_number)
WHERE now.valid_to IS NULL
    AND past.valid_from <= TIMESTAMP '2025-07-15' AND coalesce(past.valid_to, 'infinity') > TIMESTAMP '2025-07-15'
