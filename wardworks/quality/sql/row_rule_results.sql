-- Every staged delivery with every row-level rule.
SELECT delivery_id, sr_number, loaded_at, unnest([
    {rule_name: 'key_missing', severity: 'error', fails: sr_number IS NULL},
    {rule_name: 'status_missing', severity: 'error', fails: status IS NULL},
    {rule_name: 'latitude_bounds', severity: 'error', fails: latitude < 41.6 OR latitude > 42.1},
    {rule_name: 'longitude_bounds', severity: 'error', fails: longitude < -87.95 OR longitude > -87.5},
    {rule_name: 'area_missing', severity: 'warn', fails: community_area_id IS NULL},
    {rule_name: 'closed_before_created', severity: 'warn', fails: closed_date < created_date}
], recursive := true)
FROM ${stg_requests}
