-- The keys of the ward dimension after a first build.
SELECT ward_id || '_' || unnest((SELECT list(map_version) FROM ward_map_versions)) AS ward_map_key
FROM (SELECT ward_id FROM ${stg_requests} GROUP BY ward_id HAVING count(ward_id) > 0)
