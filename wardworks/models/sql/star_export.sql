-- The fact joined to all its dimensions.
WITH calendar AS (FROM ${dim_date})
SELECT
    sr_number, status, origin, street_address, resolution_time_days,
    sr_type, sr_short_code, owner_department, community_area_id, zip_code, police_beat, precinct,
    split_part(ward_map_key, '_', 1)::INTEGER AS ward_id,
    ward_map_key[strpos(ward_map_key, '_') + 1:] AS map_version,
    created.date_year AS created_year, created.date_quarter AS created_quarter,
    created.day_name AS created_day_name, created.is_weekend AS created_on_weekend,
    closed.date_year AS closed_year, closed.month_name AS closed_month_name
FROM ${fct_requests} AS fact
LEFT JOIN ${dim_service_type} AS service USING (service_type_key)
LEFT JOIN ${dim_location} AS place USING (location_key)
LEFT JOIN calendar AS created ON created.date_key = created_date_key
LEFT JOIN calendar AS closed ON closed.date_key = closed_date_key
