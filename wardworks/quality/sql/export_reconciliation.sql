-- The exports against the stored requests.
WITH stored AS (
    FROM ${latest_requests}
), exported AS (
    WITH raw_requests AS (
        SELECT row_number() OVER (ORDER BY file_name, line_no) AS delivery_id, NULL::TIMESTAMP AS loaded_at,
            * EXCLUDE (file_name, line_no)
        FROM ${source_csv_tolerant}
    )
    FROM ${latest_requests}
), compared AS (
    SELECT
        sr_number,
        concat_ws(
            ',',
            if(exported.status IS DISTINCT FROM stored.status, 'status', NULL),
            if(exported.sr_type IS DISTINCT FROM stored.sr_type, 'sr_type', NULL),
            if(exported.created_date IS DISTINCT FROM stored.created_date, 'created_date', NULL),
            if(exported.last_modified_date IS DISTINCT FROM stored.last_modified_date, 'last_modified_date', NULL),
            if(exported.closed_date IS DISTINCT FROM stored.closed_date, 'closed_date', NULL),
            if(exported.street_address IS DISTINCT FROM stored.street_address, 'street_address', NULL),
            if(exported.ward_id IS DISTINCT FROM stored.ward_id, 'ward_id', NULL),
            if(exported.community_area_id IS DISTINCT FROM stored.community_area_id, 'community_area_id', NULL)
        ) AS unequal,
        CASE WHEN stored.sr_number IS NULL THEN 'only_export' WHEN exported.sr_number IS NULL THEN 'only_stored'
            WHEN unequal = '' THEN 'same' ELSE 'differs' END AS verdict,
        exported.status AS export_status,
        stored.status AS stored_status
    FROM exported FULL JOIN stored USING (sr_number)
)
SELECT sr_number, verdict, if(verdict = 'differs', unequal, NULL) AS changed_columns, export_status, stored_status
FROM compared
