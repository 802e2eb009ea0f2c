-- The early members whose key differs after renumbering.
WITH early AS (
    SELECT * FROM raw_requests WHERE loaded_at < TIMESTAMP '2026-01-01'
), old_members AS (
    WITH raw_requests AS (FROM early)
    FROM ${dimension_members}
), old_facts AS (
    WITH raw_requests AS (FROM early)
    SELECT unnest(['dim_location', 'dim_service_type']) AS dimension_name,
        unnest([location_key, service_type_key]) AS member_key, sr_number
    FROM ${fct_requests}
)
SELECT dimension_name, old_members.member_key AS old_key, new_members.member_key AS new_key,
    count(sr_number) AS stored_facts
FROM old_members
LEFT JOIN old_facts USING (dimension_name, member_key)
JOIN ${dimension_members} AS new_members USING (dimension_name, attributes)
WHERE old_key <> new_key
GROUP BY ALL
