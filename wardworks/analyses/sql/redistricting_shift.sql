-- Each ward's volume under the two maps.
SELECT
    ward_id,
    count(*) FILTER (map_version = '2015_MAP') AS historical_map_volume,
    count(*) FILTER (map_version = '2023_MAP') AS current_map_volume,
    current_map_volume - historical_map_volume AS volume_shift,
    row_number() OVER (ORDER BY ward_id) AS sort_rank
FROM ${mapped_requests}
WHERE year(created_date) BETWEEN 2022 AND 2026 AND map_version IN ('2015_MAP', '2023_MAP')
GROUP BY ward_id
