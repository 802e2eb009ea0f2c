-- Each export line with its cells; these are null if it is badly quoted.
SELECT
    *,
    line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
    CASE WHEN regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+') THEN list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1),
        lambda cell: nullif(if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell), '')
    ) END AS cells
FROM export_lines
