-- The requests whose ward key differs under the newest edition of the maps.
WITH restated AS (
    WITH ward_map_versions AS (FROM ward_map_edits QUALIFY edited_at = max(edited_at) OVER ())
    SELECT sr_number, ward_map_key AS new_key FROM ${mapped_requests}
)
SELECT sr_number, created_date, ward_map_key AS old_key, new_key
FROM ${mapped_requests} AS stored JOIN restated USING (sr_number)
WHERE old_key IS DISTINCT FROM new_key AND EXISTS (FROM ward_map_edits)
