-- The rows of `named_fields`, with their map `field` spread over the declared columns.
SELECT
    * EXCLUDE (field),
    field['sr_number'] AS sr_number, field['parent_sr_number'] AS parent_sr_number,
    field['legacy_sr_number'] AS legacy_sr_number, field['sr_type'] AS sr_type,
    field['sr_short_code'] AS sr_short_code, field['status'] AS status, field['origin'] AS origin,
    field['created_department'] AS created_department, field['owner_department'] AS owner_department,
    field['created_date'] AS created_date, field['last_modified_date'] AS last_modified_date,
    field['closed_date'] AS closed_date, field['created_hour'] AS created_hour,
    field['created_day_of_week'] AS created_day_of_week, field['created_month'] AS created_month,
    field['duplicate'] AS duplicate, field['legacy_record'] AS legacy_record,
    field['street_address'] AS street_address, field['street_number'] AS street_number,
    field['street_direction'] AS street_direction, field['street_name'] AS street_name,
    field['street_type'] AS street_type, field['city'] AS city, field['state'] AS state,
    field['zip_code'] AS zip_code, field['ward'] AS ward, field['community_area'] AS community_area,
    field['electrical_district'] AS electrical_district, field['electricity_grid'] AS electricity_grid,
    field['police_sector'] AS police_sector, field['police_district'] AS police_district,
    field['police_beat'] AS police_beat, field['precinct'] AS precinct,
    field['sanitation_division_days'] AS sanitation_division_days, field['x_coordinate'] AS x_coordinate,
    field['y_coordinate'] AS y_coordinate, field['latitude'] AS latitude, field['longitude'] AS longitude,
    field['location'] AS location
FROM named_fields
