-- The fact's references that lead nowhere.
WITH fact AS (
    FROM ${fct_requests}
), pointers AS (
    UNPIVOT (SELECT sr_number, COLUMNS('_key$|^parent_sr_number')::VARCHAR FROM fact)
    ON COLUMNS(* EXCLUDE (sr_number)) INTO NAME column_name VALUE missing_value
), targets (column_name, missing_value) AS (
    SELECT unnest(['created_date_key', 'closed_date_key']), date_key::VARCHAR FROM ${dim_date}
    UNION ALL SELECT 'ward_map_key', ward_map_key FROM ${first_ward_keys}
    UNION ALL SELECT 'service_type_key', service_type_key::VARCHAR FROM ${dim_service_type}
    UNION ALL SELECT 'location_key', location_key::VARCHAR FROM ${dim_location}
    UNION ALL SELECT 'parent_sr_number', sr_number FROM fact
)
SELECT * FROM pointers ANTI JOIN targets USING (column_name, missing_value)
