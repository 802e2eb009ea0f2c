"""SCD Type 2 request histories that track changes between loads."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, md5, year

from wardworks.functions.dates import timestamp_ntz_lit
from wardworks.functions.logic import present
from wardworks.models.staging import change_time, recency_order, stage
from wardworks.operators.dedup import latest_per_key
from wardworks.operators.history import versions_by_comparison, versions_by_timestamp
from wardworks.schemas import REQUEST_KEY
from wardworks.storage.partitioned import PartitionedTable, Partitioning

HISTORY_KEY = (REQUEST_KEY, "valid_from")

# A change in any of these columns creates a new version of the request.
TRACKED_COLUMNS = ("status", "closed_date", "last_modified_date")

# Columns stored with each version.
RECORDED_COLUMNS = (
    "sr_number",
    "status",
    "created_date",
    "closed_date",
    "last_modified_date",
    "sr_type",
    "sr_short_code",
    "owner_department",
    "ward_id",
    "community_area_id",
)


def history_table(spark: SparkSession, warehouse_dir: str) -> PartitionedTable:
    """Return the history table. Open versions sort first in each file, so scans for them can skip closed ones."""
    partitioning = Partitioning(
        "created_year", year("created_date"), order=["valid_to"]
    )
    return PartitionedTable(
        spark, f"{warehouse_dir}/snp_service_requests", HISTORY_KEY, partitioning
    )


def lifecycle_changes(
    history: DataFrame | None, requests: DataFrame, run_time: datetime | None
) -> DataFrame:
    """Return the rows to upsert into the lifecycle history for a snapshot of `requests` at `run_time`."""
    snapshot = requests.select(
        *RECORDED_COLUMNS, timestamp_ntz_lit(run_time).alias("valid_from")
    )
    if history is None:
        return _with_version_metadata(
            snapshot.withColumn("valid_to", timestamp_ntz_lit(None))
        )
    return _with_version_metadata(
        versions_by_comparison(
            history, snapshot, [REQUEST_KEY], TRACKED_COLUMNS, "valid_from"
        )
    )


def replay_lifecycle(raw: DataFrame) -> DataFrame:
    """Backfill the lifecycle history in one pass, as if a snapshot had run after every load."""
    prior_loads_window = (
        Window.partitionBy(REQUEST_KEY)
        .orderBy("loaded_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    high_water_mark = col("_known_change")
    snapshots = (
        _latest_per_load(raw)
        .withColumn("_known_change", F.max(change_time()).over(prior_loads_window))
        .filter(high_water_mark.isNull() | (change_time() >= high_water_mark))
        .select(*RECORDED_COLUMNS, "loaded_at")
    )
    return _with_version_metadata(
        versions_by_comparison(
            None, snapshots, [REQUEST_KEY], TRACKED_COLUMNS, "loaded_at"
        )
    )


def modification_changes(history: DataFrame | None, raw: DataFrame) -> DataFrame:
    """Return the rows to upsert into a history versioned by request change time, treating each load as a run."""
    recorded_columns = (
        "delivery_id",
        "status",
        "closed_date",
        "owner_department",
        "ward_id",
    )
    snapshots = _latest_per_load(raw).select(
        REQUEST_KEY, *recorded_columns, "loaded_at", change_time().alias("changed_at")
    )
    versions = versions_by_timestamp(
        history, snapshots, [REQUEST_KEY], col("changed_at"), "loaded_at"
    )
    return versions.select(
        REQUEST_KEY, "version_no", *recorded_columns, "valid_from", "valid_to"
    )


def _with_version_metadata(versions: DataFrame) -> DataFrame:
    version_id = md5(
        concat_ws("|", col("valid_from").cast("string"), REQUEST_KEY)
    ).alias("scd_id")
    updated_at = col("valid_from").alias("updated_at")
    return versions.select(
        *RECORDED_COLUMNS, version_id, updated_at, "valid_from", "valid_to"
    )


def _latest_per_load(raw: DataFrame) -> DataFrame:
    # Deduplicate first so downstream history windows see at most one row per request and load.
    staged = stage(raw, RECORDED_COLUMNS).filter(present(REQUEST_KEY))
    return latest_per_key(staged, [REQUEST_KEY, "loaded_at"], recency_order())
