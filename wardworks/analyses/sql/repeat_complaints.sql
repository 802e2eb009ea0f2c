-- Service types by the share of requests that have another in the three days before them.
WITH judged AS (
    SELECT sr_type, created_date::DATE AS day, day IS NOT NULL AND (
        row_number() OVER (PARTITION BY sr_type, street_address, day) > 1
        OR count(*) OVER (
            PARTITION BY sr_type, street_address ORDER BY day
            RANGE BETWEEN INTERVAL 3 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
        ) > 0
    ) AS is_repeat
    FROM ${fct_requests} AS fact JOIN ${dim_service_type} AS service USING (service_type_key)
    WHERE street_address IS NOT NULL
), totals AS (
    SELECT sr_type, count(*) AS total_requests, count(*) FILTER (is_repeat) AS duplicate_requests,
        round(duplicate_requests / total_requests * 10000) / 10000 AS duplicate_ratio
    FROM judged
    GROUP BY ALL
)
SELECT *, rank() OVER (ORDER BY duplicate_ratio DESC) AS sort_rank FROM totals WHERE total_requests >= 100
