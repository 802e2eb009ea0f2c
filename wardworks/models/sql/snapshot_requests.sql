-- A version for each run that sees a request's status, closing time or modification time change.
WITH versions AS (
    FROM ${states_by_load}
    QUALIFY (status, closed_date, last_modified_date) IS DISTINCT FROM
        lag((status, closed_date, last_modified_date)) OVER (PARTITION BY sr_number ORDER BY run_time)
)
SELECT
    sr_number, status, created_date, closed_date, last_modified_date,
    sr_type, sr_short_code, owner_department, ward_id, community_area_id,
    md5(run_time || '|' || sr_number) AS scd_id, run_time AS updated_at, run_time AS valid_from,
    lead(run_time) OVER (PARTITION BY sr_number ORDER BY run_time) AS valid_to
FROM versions
