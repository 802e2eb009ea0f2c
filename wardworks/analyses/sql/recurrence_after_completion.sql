-- Each completed request with the first other complaint of its kind after its closing.
WITH requests AS (
    FROM ${latest_requests} WHERE sr_type IS NOT NULL AND street_address IS NOT NULL
)
SELECT
    done.sr_number, done.sr_type, done.street_address, done.closed_date,
    min((later.created_date, later.sr_number))[2] AS next_sr_number,
    min(later.created_date)::DATE - done.closed_date::DATE AS days_to_next,
    (days_to_next <= 30) IS TRUE AS recurred
FROM requests AS done
LEFT JOIN requests AS later
    ON later.sr_type = done.sr_type AND later.street_address = done.street_address
    AND later.created_date > done.closed_date AND later.sr_number <> done.sr_number
WHERE done.status = 'COMPLETED' AND done.closed_date IS NOT NULL
GROUP BY done.sr_number, done.sr_type, done.street_address, done.closed_date
