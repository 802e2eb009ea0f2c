-- Each ward's ten addresses with the most repeats.
SELECT
    ward_id,
    (row_number() OVER (PARTITION BY ward_id ORDER BY repeat_requests DESC, requests DESC, street_address))::INTEGER
        AS address_rank,
    * EXCLUDE (ward_id)
FROM (
    SELECT ward_id, street_address, count(*) AS requests, count(*) FILTER (is_repeat) AS repeat_requests,
        count(DISTINCT sr_type) AS service_types, max(created_date) AS last_created
    FROM ${episode_members}
    WHERE ward_id IS NOT NULL AND street_address <> ''
    GROUP BY ALL
)
WHERE repeat_requests > 0
QUALIFY address_rank <= 10
