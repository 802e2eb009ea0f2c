-- Requests and deliveries per ward, map and creation day.
SELECT ward_map_key, created_date::DATE AS date_day, count(DISTINCT sr_number) AS requests, count(*) AS deliveries
FROM (
    SELECT sr_number, created_date, ward_id || '_' || map_version AS ward_map_key
    FROM ${stg_requests}
    LEFT JOIN ward_map_versions ON created_date BETWEEN effective_from AND coalesce(effective_to, 'infinity')
    WHERE sr_number IS NOT NULL AND created_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY effective_from DESC, map_version DESC) = 1
)
GROUP BY ALL
