-- Declared and discovered fields per dataset.
WITH members AS (
    SELECT *, CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type) END AS kind
    FROM ${json_members}
), declared AS (
    SELECT column_name FROM ${declared_columns}
), datasets AS (
    SELECT dataset_name, count(DISTINCT record_id) AS records FROM members GROUP BY dataset_name
), fields AS (
    SELECT dataset_name, name FROM members WHERE name IS NOT NULL
    UNION
    SELECT dataset_name, unnest((SELECT list(column_name) FROM declared)) FROM datasets
)
SELECT dataset_name, name AS field_name, name IN (FROM declared) AS is_declared, records,
    count(record_id) AS present_records, count(*) FILTER (kind <> 'null') AS filled_records,
    coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS json_kinds
FROM fields JOIN datasets USING (dataset_name) LEFT JOIN members USING (dataset_name, name)
GROUP BY dataset_name, name, records
