-- The early members under their first keys, then the later ones.
WITH early AS (
    SELECT * FROM raw_requests WHERE loaded_at < TIMESTAMP '2026-01-01'
), first_members AS (
    WITH raw_requests AS (FROM early)
    SELECT struct_pack(*COLUMNS(* EXCLUDE (location_key))) AS attributes FROM ${dim_location}
), members AS (
    SELECT *, struct_pack(*COLUMNS(* EXCLUDE (location_key))) AS attributes FROM ${dim_location}
), dated AS (
    SELECT members.*, if(first_members.attributes IS NULL, 2, 1) AS added_by_run
    FROM members LEFT JOIN first_members ON members.attributes IS NOT DISTINCT FROM first_members.attributes
)
SELECT row_number() OVER (ORDER BY added_by_run, dated.location_key) AS location_key,
    * EXCLUDE (location_key, attributes)
FROM dated
