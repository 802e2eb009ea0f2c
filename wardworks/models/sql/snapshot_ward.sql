-- Every ward under each start that a map has moved forward to.
WITH editions AS (
    SELECT TIMESTAMP '-infinity' AS edited_at, * FROM ward_map_versions
    UNION ALL BY NAME
    SELECT * FROM ward_map_edits
), versions AS (
    SELECT *, lead(effective_from) OVER (PARTITION BY map_version ORDER BY edited_at) AS next_start
    FROM editions AS edition
    WHERE NOT EXISTS (
        FROM editions AS earlier
        WHERE earlier.map_version = edition.map_version AND earlier.edited_at < edition.edited_at
            AND earlier.effective_from >= edition.effective_from
    )
), per_ward AS (
    SELECT *, unnest((SELECT list(DISTINCT ward_id) FILTER (ward_id IS NOT NULL) FROM ${stg_requests})) AS ward_id
    FROM versions
)
SELECT
    concat_ws('_', ward_id, map_version) AS ward_map_key, ward_id, map_version, effective_from, effective_to,
    effective_from AS valid_from,
    ifnull(strftime(next_start, '%Y-%m-%d %H:%M:%S'), '9999-12-31 23:59:59') AS valid_to,
    next_start IS NULL AS is_current
FROM per_ward
