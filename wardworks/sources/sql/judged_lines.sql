-- Each export line after its header, with its values and any reason to reject it.
WITH split AS (
    SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS delivery_id FROM ${split_lines}
), body AS (
    SELECT line.*, header.cells AS names, len(line.cells) = len(header.cells) AS fits
    FROM split AS line JOIN split AS header USING (file_name)
    WHERE header.is_header AND NOT line.is_header
), cell AS (
    SELECT delivery_id, lower(trim(unnest(names))) AS name, unnest(cells) AS text,
        generate_subscripts(names, 1) AS place
    FROM body
    WHERE fits
), respelt AS (
    SELECT delivery_id, name, coalesce(
        CASE WHEN name LIKE '%date' AND regexp_full_match(trim(text), '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d [AP]M')
            THEN try_strptime(trim(text), '%m/%d/%Y %I:%M:%S %p')::VARCHAR END,
        text
    ) AS text
    FROM cell
    WHERE name IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY delivery_id, name)
), named_fields AS (
    SELECT delivery_id, NULL::TIMESTAMP AS loaded_at, map_from_entries(list((name, text))) AS field
    FROM respelt
    GROUP BY delivery_id
), raw_requests AS (
    FROM ${spread_fields}
), faults AS (
    SELECT delivery_id, arg_min(column_name, column_no) AS bad_column
    FROM ${cast_failures} AS failure JOIN ${declared_columns} AS declared USING (column_name)
    GROUP BY delivery_id
)
SELECT
    file_name, line_no,
    CASE WHEN line_text = '' THEN 'empty' WHEN fits IS NOT TRUE THEN 'shape'
        WHEN bad_column IS NOT NULL THEN 'value' END AS reason,
    bad_column, line_text, raw_requests.* EXCLUDE (delivery_id, loaded_at)
FROM body LEFT JOIN raw_requests USING (delivery_id) LEFT JOIN faults USING (delivery_id)
