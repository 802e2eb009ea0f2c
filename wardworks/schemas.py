"""Schemas for service requests and their source tables."""

from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

REQUEST_KEY = "sr_number"

# Service request columns, as named in the source. The raw table stores all of them as strings.
REQUEST_COLUMNS = (
    "sr_number",
    "parent_sr_number",
    "legacy_sr_number",
    "sr_type",
    "sr_short_code",
    "status",
    "origin",
    "created_department",
    "owner_department",
    "created_date",
    "last_modified_date",
    "closed_date",
    "created_hour",
    "created_day_of_week",
    "created_month",
    "duplicate",
    "legacy_record",
    "street_address",
    "street_number",
    "street_direction",
    "street_name",
    "street_type",
    "city",
    "state",
    "zip_code",
    "ward",
    "community_area",
    "electrical_district",
    "electricity_grid",
    "police_sector",
    "police_district",
    "police_beat",
    "precinct",
    "sanitation_division_days",
    "x_coordinate",
    "y_coordinate",
    "latitude",
    "longitude",
    "location",
)

# Target types for the columns that are cast from strings, in schema order.
TYPED_COLUMNS = {
    "created_date": "timestamp",
    "last_modified_date": "timestamp",
    "closed_date": "timestamp",
    "created_hour": "int",
    "created_day_of_week": "int",
    "created_month": "int",
    "duplicate": "boolean",
    "legacy_record": "boolean",
    "ward": "int",
    "community_area": "int",
    "x_coordinate": "double",
    "y_coordinate": "double",
    "latitude": "double",
    "longitude": "double",
}

# Request statuses, as normalized in staging.
OPEN = "OPEN"
COMPLETED = "COMPLETED"
CANCELED = "CANCELED"


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_SCHEMA = _schema(
    delivery_id=LongType(),
    loaded_at=TimestampNTZType(),
    **dict.fromkeys(REQUEST_COLUMNS, StringType())
)
API_RECORD_SCHEMA = _schema(
    record_id=LongType(), dataset_name=StringType(), body=StringType()
)
EXPORT_LINE_SCHEMA = _schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)
CURSOR_SCHEMA = _schema(
    dataset_name=StringType(), last_run_date=StringType(), updated_at=TimestampNTZType()
)
WARD_MAP_SCHEMA = _schema(
    map_version=StringType(),
    effective_from=TimestampNTZType(),
    effective_to=TimestampNTZType(),
)
WARD_MAP_EDIT_SCHEMA = StructType(
    [StructField("edited_at", TimestampNTZType()), *WARD_MAP_SCHEMA.fields]
)
