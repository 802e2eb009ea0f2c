-- The current requests with their resolution hours and the ward map in force at their creation.
SELECT
    request.*,
    datediff('hour', date_trunc('hour', created_date), date_trunc('hour', closed_date)) AS resolution_time_hours,
    map_version,
    ward_id || '_' || map_version AS ward_map_key
FROM ${latest_requests} AS request
LEFT JOIN ward_map_versions
    ON ward_id IS NOT NULL AND created_date BETWEEN effective_from AND coalesce(effective_to, 'infinity')
QUALIFY row_number() OVER (PARTITION BY sr_number ORDER BY effective_from DESC, map_version DESC) = 1
