-- The main facts of each request, and the delivery that they come from.
SELECT sr_number, status, nullif(sr_type, '') AS sr_type, nullif(community_area_id, -1) AS community_area_id,
    zip_code, ward_map_key, created_date, last_modified_date, closed_date, resolution_time_hours, loaded_at
FROM ${mapped_requests}
