-- Addresses per old and new ward.
WITH moves AS (
    SELECT
        first(ward_id ORDER BY created_date DESC, sr_number) FILTER (map_version = '2015_MAP') AS old_ward_id,
        first(ward_id ORDER BY created_date, sr_number) FILTER (map_version = '2023_MAP') AS new_ward_id,
        count(*) AS requests
    FROM ${mapped_requests}
    WHERE map_version IN ('2015_MAP', '2023_MAP') AND street_address <> ''
    GROUP BY street_address
    HAVING count(DISTINCT map_version) = 2
)
SELECT old_ward_id, new_ward_id, count(*) AS addresses, sum(requests)::BIGINT AS requests,
    count(*) / sum(count(*)) OVER (PARTITION BY old_ward_id) AS share_of_old_ward
FROM moves
GROUP BY old_ward_id, new_ward_id
