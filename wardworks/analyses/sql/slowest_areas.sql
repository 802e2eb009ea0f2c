-- The five slowest areas of each service type.
WITH durations AS (
    SELECT sr_type, community_area_id, hours, median(hours) OVER (PARTITION BY sr_type) AS town_median_hours
    FROM ${completions}
    WHERE sr_type IS NOT NULL AND community_area_id IS NOT NULL
)
SELECT
    sr_type,
    (row_number() OVER (PARTITION BY sr_type ORDER BY median(hours) DESC, community_area_id))::INTEGER AS area_rank,
    community_area_id, count(*) AS requests, median(hours) AS median_hours, town_median_hours,
    median_hours - town_median_hours AS excess_hours
FROM durations
GROUP BY sr_type, community_area_id, town_median_hours
HAVING requests >= 3
QUALIFY area_rank <= 5
