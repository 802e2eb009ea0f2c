-- Each channel's share per area and year, beside the year before.
WITH mix AS (
    SELECT community_area_id, origin, year(created_date)::INTEGER AS created_year, count(*) AS requests,
        count(*) / sum(count(*)) OVER (PARTITION BY community_area_id, created_year) AS origin_share
    FROM ${latest_requests}
    WHERE community_area_id IS NOT NULL AND origin IS NOT NULL AND created_date IS NOT NULL
    GROUP BY community_area_id, origin, created_year
), year_before AS (
    SELECT community_area_id, origin, created_year + 1 AS created_year, requests AS previous_requests,
        origin_share AS previous_share
    FROM mix
)
SELECT *, requests - previous_requests AS request_change
FROM mix LEFT JOIN year_before USING (community_area_id, origin, created_year)
