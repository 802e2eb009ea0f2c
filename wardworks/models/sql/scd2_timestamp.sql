-- A version for the first run that sees each change time of a request.
WITH versions AS (
    FROM ${states_by_load}
    WHERE changed IS NOT NULL
    QUALIFY run_time = min(run_time) OVER (PARTITION BY sr_number, changed)
)
SELECT sr_number, (row_number() OVER history)::INTEGER AS version_no, delivery_id, status, closed_date,
    owner_department, ward_id, changed AS valid_from, lead(changed) OVER history AS valid_to
FROM versions
WINDOW history AS (PARTITION BY sr_number ORDER BY changed)
