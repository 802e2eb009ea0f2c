-- What became of each load's deliveries.
WITH arrivals AS (
    SELECT sr_number, loaded_at, count(*) AS copies,
        max(coalesce(last_modified_date, created_date, '-infinity')) AS changed
    FROM ${stg_requests}
    GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT max(changed) FROM arrivals AS earlier
        WHERE earlier.sr_number = arrival.sr_number AND earlier.loaded_at < arrival.loaded_at
    ) AS known
    FROM arrivals AS arrival
)
SELECT
    loaded_at,
    sum(copies)::BIGINT AS deliveries,
    sum(if(sr_number IS NULL, copies, 0))::BIGINT AS keyless,
    count(sr_number) FILTER (known IS NULL) AS inserted,
    count(*) FILTER (changed > known) AS newer,
    count(*) FILTER (changed = known) AS same_time,
    count(*) FILTER (changed < known) AS older,
    deliveries - keyless - count(sr_number) AS extra_in_batch
FROM compared
GROUP BY loaded_at
