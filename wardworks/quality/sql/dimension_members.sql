-- The members of both numbered dimensions, their attributes as one text.
SELECT 'dim_location' AS dimension_name, location_key AS member_key,
    json_array(*COLUMNS(* EXCLUDE (location_key)))::VARCHAR AS attributes
FROM ${dim_location}
UNION ALL
SELECT 'dim_service_type', service_type_key, json_array(*COLUMNS(* EXCLUDE (service_type_key)))::VARCHAR
FROM ${dim_service_type}
