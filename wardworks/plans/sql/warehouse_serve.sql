-- The resolution trend without the placeholder area.
SELECT * REPLACE (rank() OVER (ORDER BY current_year_median_days DESC) AS sort_rank)
FROM ${resolution_trend}
WHERE community_area_id <> -1
