-- Requests with earlier ones of their type close by, at another address.
WITH located AS (
    SELECT sr_number, sr_type, street_address, created_date, x_coordinate AS x, y_coordinate AS y
    FROM ${latest_requests}
    WHERE x > 0 AND y > 0
), pairs AS (
    SELECT request.sr_number, request.sr_type, other.sr_number AS other_number, other.created_date AS other_created,
        sqrt((request.x - other.x) ** 2 + (request.y - other.y) ** 2) AS feet
    FROM (SELECT *, created_date::DATE - unnest([0, 1, 2, 3]) AS day FROM located) AS request
    JOIN located AS other ON other.sr_type = request.sr_type AND other.created_date::DATE = day
    WHERE other.street_address <> request.street_address AND other.created_date < request.created_date
)
SELECT sr_number, sr_type, count(*) AS neighbours,
    first(other_number ORDER BY feet, other_created DESC, other_number) AS nearest_sr_number, min(feet) AS distance_feet
FROM pairs
WHERE feet <= 300
GROUP BY ALL
