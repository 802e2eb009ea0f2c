-- Each request with every current ward row in force at its creation.
SELECT sr_number, request.ward_id, created_date, ward_map_key, map_version,
    count(ward_map_key) OVER (PARTITION BY sr_number) AS matches
FROM ${latest_requests} AS request
LEFT JOIN (FROM ${snapshot_ward} WHERE is_current) AS ward
    ON ward.ward_id = request.ward_id AND created_date BETWEEN effective_from AND coalesce(effective_to, 'infinity')
