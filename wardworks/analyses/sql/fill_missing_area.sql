-- Requests without an area, with that of the nearest donor.
WITH requests AS (
    SELECT sr_number, community_area_id AS area, x_coordinate AS x, y_coordinate AS y, x > 0 AND y > 0 AS is_located
    FROM ${latest_requests}
), nearest AS (
    SELECT request.sr_number, donor.area AS filled_area_id,
        sqrt((request.x - donor.x) ** 2 + (request.y - donor.y) ** 2) AS distance_feet
    FROM requests AS request JOIN requests AS donor ON donor.x BETWEEN request.x - 1000 AND request.x + 1000
    WHERE request.is_located AND request.area IS NULL AND donor.is_located AND donor.area > 0 AND distance_feet <= 1000
    QUALIFY row_number() OVER (PARTITION BY request.sr_number ORDER BY distance_feet, filled_area_id) = 1
)
SELECT sr_number,
    CASE WHEN filled_area_id IS NOT NULL THEN 'filled' WHEN is_located THEN 'no_donor' ELSE 'no_point' END AS outcome,
    filled_area_id, distance_feet
FROM requests LEFT JOIN nearest USING (sr_number)
WHERE area IS NULL
