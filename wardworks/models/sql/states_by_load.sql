-- For each load that delivers a request, the newest delivery of it loaded by then.
WITH deliveries AS (FROM ${stg_requests})
SELECT run_time, deliveries.*, coalesce(last_modified_date, created_date) AS changed
FROM (SELECT DISTINCT sr_number, loaded_at AS run_time FROM deliveries) AS runs
JOIN deliveries ON deliveries.sr_number = runs.sr_number AND loaded_at <= run_time
QUALIFY row_number() OVER (
    PARTITION BY runs.sr_number, run_time ORDER BY changed DESC NULLS LAST, loaded_at DESC, delivery_id DESC
) = 1
