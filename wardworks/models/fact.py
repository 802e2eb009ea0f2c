"""The request fact table: one row per request, with its dimension keys and resolution time."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, year

from wardworks.functions.dates import HOURS_PER_DAY, date_key
from wardworks.models.dimensions import LOCATION, SERVICE_TYPE
from wardworks.models.staging import (
    change_time,
    current_requests,
    resolution_hours,
    staged_value,
)
from wardworks.models.wards import WardMap, with_ward_map
from wardworks.operators.frames import run_concurrently
from wardworks.operators.joins import PlaceholderLookup
from wardworks.operators.merge import since_high_water_mark
from wardworks.schemas import REQUEST_KEY
from wardworks.storage.partitioned import PartitionedTable, Partitioning
from wardworks.storage.scratch import materialize
from wardworks.storage.tables import Table

# Fact table columns, in output order.
FACT_COLUMNS = (
    "sr_number",
    "parent_sr_number",
    "legacy_sr_number",
    "ward_map_key",
    "service_type_key",
    "location_key",
    "created_date_key",
    "closed_date_key",
    "status",
    "origin",
    "is_duplicate",
    "is_legacy_record",
    "street_address",
    "street_number",
    "street_direction",
    "street_name",
    "street_type",
    "city",
    "state",
    "latitude",
    "longitude",
    "x_coordinate",
    "y_coordinate",
    "created_date",
    "last_modified_date",
    "closed_date",
    "resolution_time_hours",
    "resolution_time_days",
)

# A superset of the staged columns needed to build the fact table.
FACT_INPUTS = frozenset(
    [*FACT_COLUMNS, *SERVICE_TYPE.matched_on, *LOCATION.matched_on, "ward_id"]
)


def fact_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the fact table in the given warehouse directory, partitioned by `created_year`."""
    partitioning = Partitioning("created_year", year("created_date"))
    return PartitionedTable(
        spark, f"{folder}/fct_requests", [REQUEST_KEY], partitioning
    )


def build_fact(
    requests: DataFrame,
    service_type_lookup: PlaceholderLookup,
    location_lookup: PlaceholderLookup,
    maps: Sequence[WardMap],
    also: Sequence[str] = (),
) -> DataFrame:
    """Build fact rows from the given current requests. `also` lists extra columns to pass through."""
    enriched = location_lookup.add_to(
        service_type_lookup.add_to(with_ward_map(requests, maps))
    )
    derived_columns = {
        "created_date_key": date_key(col("created_date")),
        "closed_date_key": date_key(col("closed_date")),
        "resolution_time_hours": resolution_hours(),
        "resolution_time_days": resolution_hours() / HOURS_PER_DAY,
    }
    return enriched.withColumns(derived_columns).select(*FACT_COLUMNS, *also)


def update_by_high_water_mark(
    raw: DataFrame, maps: Sequence[WardMap], folder: str, run: int
) -> DataFrame:
    """Upsert records changed at or after the high-water mark into the fact table under `folder`, and return it.

    The first run is a full load. Each row records the `run` that wrote it in `written_by_run`. This approach does
    not need to track which raw records are new, but it misses backfills older than the high-water mark; the
    warehouse jobs merge each batch by its own keys instead.
    """
    spark = raw.sparkSession
    fact = fact_table(spark, folder)
    if fact.exists():
        raw_change_time = coalesce(
            staged_value("last_modified_date"), staged_value("created_date")
        )
        raw = materialize(
            since_high_water_mark(raw, raw_change_time, fact.read(), change_time())
        )
    dim_updates = (
        partial(dim.extend, Table(spark, f"{folder}/{dim.name}"), raw)
        for dim in (SERVICE_TYPE, LOCATION)
    )
    fact_rows = build_fact(
        current_requests(raw, FACT_INPUTS), *run_concurrently(spark, *dim_updates), maps
    )
    fact.upsert(fact_rows.withColumn("written_by_run", lit(run)))
    return fact.read()
