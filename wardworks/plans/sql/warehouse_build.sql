-- The size of each model after a first build.
SELECT 'ward_map_versions' AS table_name, count(*) AS row_count, count(DISTINCT map_version) AS distinct_keys
FROM ward_map_versions
UNION ALL SELECT 'stg_requests', count(*), count(DISTINCT sr_number) FROM ${stg_requests}
UNION ALL SELECT unnest(['fct_requests', 'snp_service_requests']), count(*), count(*) FROM ${latest_requests}
UNION ALL SELECT unnest(['snp_dim_ward', 'dim_ward']), count(*), count(DISTINCT ward_map_key) FROM ${first_ward_keys}
UNION ALL SELECT 'dim_location', count(*), count(*) FROM ${dim_location}
UNION ALL SELECT 'dim_service_type', count(*), count(*) FROM ${dim_service_type}
UNION ALL SELECT 'dim_date', count(*), count(*) FROM ${dim_date}
