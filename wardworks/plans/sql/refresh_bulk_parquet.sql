-- The stored requests after the upload is loaded.
WITH upload AS MATERIALIZED (
    FROM raw_requests WHERE false
    UNION ALL BY NAME
    SELECT row_number() OVER () AS delivery_id, * FROM ${upload_as_text} QUALIFY bool_and(sr_number IS NOT NULL) OVER ()
), precedence AS (
    WITH raw_requests AS (FROM upload)
    SELECT delivery_id, -row_number() OVER (
        ORDER BY closed_date DESC, status DESC, created_date DESC, last_modified_date DESC, sr_type DESC,
            ward_id DESC, community_area_id DESC, zip_code DESC
    ) AS place
    FROM ${stg_requests}
), batch AS (
    SELECT upload.* EXCLUDE (loaded_at) REPLACE (place AS delivery_id) FROM upload JOIN precedence USING (delivery_id)
)
FROM ${merged_batch}
