-- Each request as if the loads with a null request number had never arrived.
WITH remaining AS (
    FROM raw_requests QUALIFY bool_and(sr_number IS NOT NULL) OVER (PARTITION BY loaded_at)
), final AS (
    WITH raw_requests AS (FROM remaining)
    SELECT sr_number, delivery_id, deliveries, stored.status, ward_map_key, stored.last_modified_date,
        stored.closed_date, versions
    FROM ${latest_requests}
    JOIN ${stored_requests} AS stored USING (sr_number)
    JOIN (SELECT sr_number, count(*) AS versions FROM ${snapshot_requests} GROUP BY ALL) USING (sr_number)
)
SELECT
    sr_number,
    CASE WHEN final.delivery_id IS NULL THEN 'removed' WHEN final.delivery_id <> earlier.delivery_id THEN 'reverted'
        ELSE 'kept' END AS withdrawal,
    final.status, ward_map_key, final.last_modified_date, final.closed_date,
    coalesce(final.deliveries, 0) AS raw_deliveries, coalesce(versions, 0) AS history_versions,
    (SELECT outcome FROM ${check_ingestion} WHERE check_scope = 'table') AS gate_before,
    if(EXISTS (FROM remaining), 'ok', 'empty') AS gate_after
FROM ${latest_requests} AS earlier LEFT JOIN final USING (sr_number)
