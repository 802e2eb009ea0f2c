-- Every raw delivery, cleaned and typed.
WITH trimmed AS (
    SELECT delivery_id, loaded_at, location, trim(COLUMNS(* EXCLUDE (delivery_id, loaded_at, location)))
    FROM raw_requests
), typed AS (
    SELECT
        delivery_id, loaded_at, location, street_address,
        nullif(COLUMNS('sr_number$|^zip_code|^electric|^police|^precinct|^sanitation'), ''),
        upper(COLUMNS('^sr_type|^sr_short_code|^status|^origin|department$')),
        upper(COLUMNS('^street_(number|direction|name|type)|^city|^state')),
        try_cast(regexp_extract(
            regexp_replace(COLUMNS('_date$'), '^0000', ''),
            '^\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?$'
        ) AS TIMESTAMP),
        lower(COLUMNS('^duplicate|^legacy_record')) IN ('true', 't', 'yes', 'y', '1'),
        list_filter(
            [try_cast(regexp_extract(
                COLUMNS('^created_(hour|day_of_week|month)|^ward|^community_area|coordinate$|itude$'),
                '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
            ) AS DOUBLE)],
            lambda number: isfinite(number)
        )[1]
    FROM trimmed
)
SELECT
    delivery_id, loaded_at, sr_number, parent_sr_number, legacy_sr_number,
    sr_type, sr_short_code, status, origin, created_department, owner_department,
    created_date, last_modified_date, closed_date,
    try_cast(round(COLUMNS('^created_(hour|day_of_week|month)')) AS INTEGER),
    duplicate IS TRUE AS is_duplicate, legacy_record IS TRUE AS is_legacy_record,
    street_address, street_number, street_direction, street_name, street_type, city, state, zip_code,
    try_cast(round(ward) AS INTEGER) AS ward_id, try_cast(round(community_area) AS INTEGER) AS community_area_id,
    COLUMNS('^electric|^police|^precinct|^sanitation'), COLUMNS('coordinate$|itude$'), location AS location_raw
FROM typed
