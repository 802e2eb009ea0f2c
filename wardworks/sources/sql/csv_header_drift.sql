-- The missing, repeated and undeclared columns of each export.
WITH headers AS (
    FROM ${split_lines} WHERE is_header
), listed AS (
    SELECT file_name, concat(lower(trim(cell))) AS column_name, count(*) AS mentions
    FROM (SELECT file_name, unnest(cells) AS cell FROM headers)
    GROUP BY ALL
), declared AS (
    SELECT file_name, unnest((SELECT list(column_name) FROM ${declared_columns})) AS column_name FROM headers
), loaded AS (
    SELECT file_name, count(*) AS kept FROM ${source_csv_tolerant} GROUP BY file_name
)
SELECT
    file_name, column_name,
    CASE WHEN declared.column_name IS NULL THEN 'undeclared' WHEN mentions IS NULL THEN 'missing'
        WHEN mentions > 1 THEN 'repeated' END AS finding,
    coalesce(kept, 0) AS loaded_rows
FROM listed FULL JOIN declared USING (file_name, column_name) LEFT JOIN loaded USING (file_name)
WHERE finding IS NOT NULL
