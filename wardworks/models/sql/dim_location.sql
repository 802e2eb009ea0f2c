-- The combinations of area, postal code and districts, numbered.
SELECT
    row_number() OVER (
        ORDER BY community_area_id, zip_code, police_beat, police_district, police_sector, precinct,
            sanitation_division_days, electrical_district, electricity_grid
    ) AS location_key,
    *
FROM (
    SELECT community_area_id, zip_code, police_district, police_sector, police_beat, precinct,
        sanitation_division_days, electrical_district, electricity_grid
    FROM ${stg_requests}
    GROUP BY ALL
    HAVING count(community_area_id) + count(zip_code) > 0
)
