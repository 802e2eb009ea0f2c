-- Patches of touching dense cells.
WITH RECURSIVE dense AS (
    SELECT floor(x_coordinate / 1320)::BIGINT AS x, floor(y_coordinate / 1320)::BIGINT AS y,
        count(*) AS requests, sum(x_coordinate) AS x_total, sum(y_coordinate) AS y_total
    FROM ${latest_requests}
    WHERE regexp_matches(sr_type, 'POTHOLE|GRAFFITI')
        AND x_coordinate > 0 AND y_coordinate > 0 AND x_coordinate < 1e8 AND y_coordinate < 1e8
    GROUP BY x, y
    QUALIFY count(*) * count(*) OVER () >= 2 * sum(count(*)) OVER ()
), reached (x, y, start) AS (
    SELECT x, y, [x, y] FROM dense
    UNION
    SELECT dense.x, dense.y, start
    FROM reached JOIN dense ON dense.x BETWEEN reached.x - 1 AND reached.x + 1 AND abs(dense.y - reached.y) <= 1
)
SELECT anchor[1] AS anchor_x, anchor[2] AS anchor_y, count(*) AS cells, sum(requests)::BIGINT AS requests,
    sum(x_total) / sum(requests) AS centre_x, sum(y_total) / sum(requests) AS centre_y
FROM dense JOIN (SELECT x, y, min(start) AS anchor FROM reached GROUP BY x, y) AS anchors USING (x, y)
GROUP BY anchor
