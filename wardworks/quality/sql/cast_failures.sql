-- The raw values that are not blank and yet give no staged value.
WITH staged AS (
    FROM ${stg_requests}
), raw_values AS (
    UNPIVOT (
        SELECT delivery_id,
            COLUMNS('_date$|^created_(hour|day|month)|^duplicate|_record$|^ward|_area$|coordinate$|itude$')
        FROM raw_requests
    ) ON COLUMNS(* EXCLUDE (delivery_id)) INTO NAME column_name VALUE raw_value
), parsed AS (
    UNPIVOT (
        SELECT delivery_id, COLUMNS('_date$|^created_(hour|day|month)|coordinate$|itude$') IS NOT NULL,
            ward_id IS NOT NULL AS ward, community_area_id IS NOT NULL AS community_area
        FROM staged
    ) ON COLUMNS(* EXCLUDE (delivery_id)) INTO NAME column_name VALUE has_value
)
SELECT
    delivery_id, column_name,
    CASE
        WHEN column_name LIKE '%date' THEN 'timestamp'
        WHEN column_name IN ('duplicate', 'legacy_record') THEN 'boolean'
        WHEN column_name LIKE '%coordinate' OR column_name LIKE '%itude' THEN 'double'
        ELSE 'int'
    END AS expected_type,
    raw_value, sr_number
FROM raw_values JOIN staged USING (delivery_id) LEFT JOIN parsed USING (delivery_id, column_name)
WHERE trim(raw_value) <> ''
    AND NOT coalesce(has_value, regexp_full_match(lower(trim(raw_value)), 'true|t|yes|y|1|false|f|no|n|0'))
