-- The combinations of type, code and departments, numbered.
SELECT
    row_number() OVER (ORDER BY sr_type, sr_short_code, created_department, owner_department) AS service_type_key,
    sr_type, sr_short_code, created_department, owner_department
FROM ${stg_requests}
GROUP BY sr_type, sr_short_code, created_department, owner_department
HAVING count(sr_type) > 0
