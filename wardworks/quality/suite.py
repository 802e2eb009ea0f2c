"""The warehouse's data quality check suite."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from wardworks.models.staging import stage
from wardworks.models.star import Star
from wardworks.quality.checks import (
    WARN,
    Check,
    not_null,
    refers_to,
    run_checks,
    satisfies,
    unique,
    within_bounds,
)

RAW = "raw_requests"
STAGED = "stg_requests"
FACT = "fct_requests"

# The city's bounding box, in degrees.
LATITUDE_BOUNDS = (41.6, 42.1)
LONGITUDE_BOUNDS = (-87.95, -87.5)

# Row-level rules, evaluated independently for each staged delivery.
ROW_RULES = {
    "key_missing": not_null(STAGED, "sr_number"),
    "status_missing": not_null(STAGED, "status"),
    "latitude_bounds": within_bounds(STAGED, "latitude", *LATITUDE_BOUNDS),
    "longitude_bounds": within_bounds(STAGED, "longitude", *LONGITUDE_BOUNDS),
    "area_missing": not_null(STAGED, "community_area_id", WARN),
    "closed_before_created": satisfies(
        STAGED, "closed_date", "order", "closed_date >= created_date", WARN
    ),
}

# The staged columns that the checks read.
CHECKED_COLUMNS = (
    "sr_number",
    "status",
    "latitude",
    "longitude",
    "community_area_id",
    "created_date",
    "closed_date",
)

_PRIMARY_KEYS = {
    FACT: "sr_number",
    "dim_ward": "ward_map_key",
    "dim_service_type": "service_type_key",
    "dim_location": "location_key",
    "dim_date": "date_key",
}

_FOREIGN_KEYS = (
    refers_to(FACT, "ward_map_key", "dim_ward", "ward_map_key"),
    refers_to(FACT, "service_type_key", "dim_service_type", "service_type_key"),
    refers_to(FACT, "location_key", "dim_location", "location_key"),
    refers_to(FACT, "created_date_key", "dim_date", "date_key"),
)

# A request is redelivered whenever it changes, so duplicate keys upstream of the fact table are only a warning.
RAW_KEY_PRESENT = not_null(RAW, "sr_number")
RAW_KEY_UNIQUE = unique(RAW, "sr_number", WARN)
STAGED_KEY_UNIQUE = unique(STAGED, "sr_number", WARN)
FACT_KEY_UNIQUE = unique(FACT, "sr_number")

# Reported after every load.
WAREHOUSE_CHECKS = (
    RAW_KEY_PRESENT,
    RAW_KEY_UNIQUE,
    STAGED_KEY_UNIQUE,
    *ROW_RULES.values(),
    *(
        check(table, key)
        for table, key in _PRIMARY_KEYS.items()
        for check in (unique, not_null)
    ),
    *_FOREIGN_KEYS,
)

# Referential integrity checks for all of the fact table's foreign keys.
FACT_REFERENCES = (
    *_FOREIGN_KEYS,
    refers_to(FACT, "closed_date_key", "dim_date", "date_key"),
    refers_to(FACT, "parent_sr_number", FACT, "sr_number"),
)


def check_warehouse(
    raw: DataFrame, star: Star, precomputed: Mapping[Check, int] | None = None
) -> DataFrame:
    """Run `WAREHOUSE_CHECKS` and return the report. Ward keys only need to be unique among current versions."""
    tables = {
        RAW: raw,
        STAGED: stage(raw, CHECKED_COLUMNS),
        **star.tables(),
        "dim_ward": star.wards.filter("is_current"),
    }
    return run_checks(tables, WAREHOUSE_CHECKS, precomputed)
