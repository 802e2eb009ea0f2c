-- Median days to complete street requests per area and year, against the year before.
WITH medians AS (
    SELECT community_area_id, created_year, median(round(resolution_time_days * 24)) AS hours
    FROM ${star_export}
    WHERE status = 'COMPLETED' AND regexp_matches(sr_type, 'pothole|graffiti', 'i')
        AND community_area_id + created_year + resolution_time_days IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, max(hours) OVER (
        PARTITION BY community_area_id ORDER BY created_year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING
    ) AS hours_before
    FROM medians
)
SELECT
    community_area_id, created_year AS current_year,
    round(hours * 100 / 24) / 100 AS current_year_median_days,
    round(hours_before * 100 / 24) / 100 AS previous_year_median_days,
    round((hours - hours_before) * 100 / 24) / 100 AS yoy_change_days,
    CASE sign(hours - hours_before) WHEN -1 THEN 'Improved' WHEN 1 THEN 'Worsened' ELSE 'Unchanged' END AS trend,
    rank() OVER (ORDER BY current_year_median_days DESC) AS sort_rank
FROM compared
