-- The failures of each declared check.
WITH staged AS (
    FROM ${stg_requests}
), key_lists (table_name, column_name, key_values) AS (
    SELECT 'raw_requests', 'sr_number', list(sr_number) FROM raw_requests
    UNION ALL SELECT 'stg_requests', 'sr_number', list(sr_number) FROM staged
    UNION ALL SELECT 'fct_requests', 'sr_number', list(sr_number) FROM ${latest_requests}
    UNION ALL SELECT 'dim_ward', 'ward_map_key', list(ward_map_key) FROM ${first_ward_keys}
    UNION ALL SELECT 'dim_service_type', 'service_type_key', list(service_type_key::VARCHAR) FROM ${dim_service_type}
    UNION ALL SELECT 'dim_location', 'location_key', list(location_key::VARCHAR) FROM ${dim_location}
    UNION ALL SELECT 'dim_date', 'date_key', list(date_key::VARCHAR) FROM ${dim_date}
), key_counts AS (
    SELECT table_name, value, count(*) AS copies
    FROM (SELECT table_name, unnest(key_values) AS value FROM key_lists)
    GROUP BY ALL
), results (table_name, column_name, check_kind, severity, failures) AS (
    SELECT table_name, column_name, 'not_null', 'error', coalesce(max(copies) FILTER (value IS NULL), 0)
    FROM key_lists LEFT JOIN key_counts USING (table_name)
    GROUP BY table_name, column_name
    UNION ALL
    SELECT table_name, column_name, 'unique', if(table_name IN ('raw_requests', 'stg_requests'), 'warn', 'error'),
        count(value) FILTER (copies > 1)
    FROM key_lists LEFT JOIN key_counts USING (table_name)
    GROUP BY table_name, column_name
    UNION ALL
    SELECT 'stg_requests', column_name, check_kind, rules.severity, count(delivery_id)
    FROM (
        VALUES ('status_missing', 'status', 'not_null', 'error'),
            ('area_missing', 'community_area_id', 'not_null', 'warn'),
            ('closed_before_created', 'closed_date', 'order', 'warn'),
            ('latitude_bounds', 'latitude', 'bounds', 'error'),
            ('longitude_bounds', 'longitude', 'bounds', 'error')
    ) AS rules (rule_name, column_name, check_kind, severity)
    LEFT JOIN ${check_failing_rows} AS failing USING (rule_name)
    GROUP BY column_name, check_kind, rules.severity
    UNION ALL
    SELECT 'fct_requests', column_name, 'relationships', 'error', count(sr_number)
    FROM unnest(['ward_map_key', 'service_type_key', 'location_key', 'created_date_key']) AS pointers (column_name)
    LEFT JOIN ${check_relationships} AS broken USING (column_name)
    GROUP BY column_name
)
SELECT *, if(failures = 0, 'pass', severity) AS outcome FROM results
