-- One row per request, with its dimension keys.
SELECT
    sr_number, parent_sr_number, legacy_sr_number, ward_map_key,
    (
        SELECT min(service_type_key) FROM ${dim_service_type} AS member
        WHERE member.sr_type = concat(request.sr_type) AND concat(member.sr_short_code) = concat(request.sr_short_code)
    ) AS service_type_key,
    (
        SELECT min(location_key) FROM ${dim_location} AS member
        WHERE ifnull(member.community_area_id, -1) = ifnull(request.community_area_id, -1)
            AND concat(member.zip_code) = concat(request.zip_code)
            AND concat(member.police_beat) = concat(request.police_beat)
    ) AS location_key,
    replace(created_date::DATE::VARCHAR, '-', '')::INTEGER AS created_date_key,
    replace(closed_date::DATE::VARCHAR, '-', '')::INTEGER AS closed_date_key,
    status, origin, is_duplicate, is_legacy_record, COLUMNS('^street_'), city, state,
    latitude, longitude, x_coordinate, y_coordinate, COLUMNS('_date$'),
    resolution_time_hours, resolution_time_hours / 24 AS resolution_time_days
FROM ${mapped_requests} AS request
