-- A profile of each raw column.
WITH cells AS (
    UNPIVOT (SELECT * EXCLUDE (delivery_id, loaded_at) FROM raw_requests) ON COLUMNS(*) INTO NAME column_name VALUE text
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY column_name, text) AS copies FROM cells
)
SELECT
    column_name,
    (SELECT count(*) FROM raw_requests) - count(text) AS null_rows,
    count(*) FILTER (regexp_full_match(text, '\p{Zs}*')) AS blank_rows,
    count(*) FILTER (regexp_matches(text, '^\p{Zs}|\p{Zs}$') AND regexp_matches(text, '\P{Zs}')) AS padded_rows,
    count(DISTINCT text) AS distinct_values,
    max(length(text)) AS max_length,
    first(text ORDER BY copies DESC, text) AS top_value,
    coalesce(max(copies), 0) AS top_rows
FROM ${declared_columns} AS declared LEFT JOIN counted USING (column_name)
GROUP BY column_name
