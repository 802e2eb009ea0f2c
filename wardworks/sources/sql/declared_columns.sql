-- The declared columns' names, in order.
SELECT unnest(names) AS column_name, generate_subscripts(names, 1) AS column_no
FROM (
    SELECT [
        'sr_number', 'parent_sr_number', 'legacy_sr_number', 'sr_type', 'sr_short_code', 'status', 'origin',
        'created_department', 'owner_department', 'created_date', 'last_modified_date', 'closed_date',
        'created_hour', 'created_day_of_week', 'created_month', 'duplicate', 'legacy_record', 'street_address',
        'street_number', 'street_direction', 'street_name', 'street_type', 'city', 'state', 'zip_code', 'ward',
        'community_area', 'electrical_district', 'electricity_grid', 'police_sector', 'police_district',
        'police_beat', 'precinct', 'sanitation_division_days', 'x_coordinate', 'y_coordinate', 'latitude',
        'longitude', 'location'
    ] AS names
)
