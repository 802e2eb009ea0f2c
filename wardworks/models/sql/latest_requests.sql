-- The newest delivery of each request.
SELECT * EXCLUDE (delivery_id, loaded_at), delivery_id, loaded_at, count(*) OVER (PARTITION BY sr_number) AS deliveries
FROM ${stg_requests}
WHERE sr_number IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sr_number
    ORDER BY coalesce(last_modified_date, created_date) DESC NULLS LAST, loaded_at DESC, delivery_id DESC
) = 1
