-- The fact of the early deliveries and of all those at or after their high-water mark.
WITH changes AS (
    SELECT delivery_id, loaded_at < TIMESTAMP '2026-01-01' AS is_early,
        ifnull(last_modified_date, created_date) AS changed
    FROM ${stg_requests}
    WHERE sr_number IS NOT NULL
), runs AS (
    SELECT delivery_id, max(changed) FILTER (is_early) OVER () AS mark,
        CASE WHEN mark IS NULL OR changed >= mark THEN 2 WHEN is_early THEN 1 END AS written_by_run
    FROM changes
), applied AS (
    SELECT raw_requests.* FROM raw_requests JOIN runs USING (delivery_id) WHERE written_by_run IS NOT NULL
), requests AS (
    WITH raw_requests AS (FROM applied)
    FROM ${mapped_requests}
)
SELECT
    sr_number, status, ward_map_key, street_address,
    replace(created_date::DATE::VARCHAR, '-', '')::INTEGER AS created_date_key,
    replace(closed_date::DATE::VARCHAR, '-', '')::INTEGER AS closed_date_key,
    created_date, last_modified_date, closed_date, resolution_time_hours, written_by_run
FROM requests JOIN runs USING (delivery_id)
