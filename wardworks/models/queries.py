"""Queries that build each model from a data directory. Tables are written to scratch space and read back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from wardworks.inputs import (
    FIRST_RUN_END,
    read_map_versions,
    read_maps,
    read_raw,
    read_star,
    split_loads,
)
from wardworks.models import lifecycle, staging, wards
from wardworks.models.dimensions import LOCATION, SERVICE_TYPE
from wardworks.models.fact import update_by_high_water_mark
from wardworks.models.monthly_summary import MonthlySummary
from wardworks.operators.frames import run_concurrently, repartition_if_needed
from wardworks.storage.catalog import publish_table, publish_views
from wardworks.storage.scratch import checkpoint, create_scratch_dir
from wardworks.storage.tables import KeyedTable, Table, overwrite_table


def stg_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw deliveries, cleaned and cast to their declared types."""
    return staging.stage(
        repartition_if_needed(read_raw(spark, data_dir), "delivery_id")
    )


def latest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record and delivery count for each request."""
    return staging.current_requests_with_counts(read_raw(spark, data_dir))


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension."""
    members = LOCATION.new_members(read_raw(spark, data_dir))
    return overwrite_table(members, create_scratch_dir(spark, LOCATION.name))


def dim_service_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the service type dimension."""
    members = SERVICE_TYPE.new_members(read_raw(spark, data_dir))
    return overwrite_table(members, create_scratch_dir(spark, SERVICE_TYPE.name))


def dim_location_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension from the initial loads, then append new members, preserving surrogate keys."""
    raw = read_raw(spark, data_dir)
    initial_loads, _ = split_loads(raw, FIRST_RUN_END)
    table = Table(spark, create_scratch_dir(spark, LOCATION.name))
    for run, deliveries in enumerate([initial_loads, raw], start=1):
        new_members = LOCATION.new_members(deliveries, table.read_if_exists())
        table.append(new_members.withColumn("added_by_run", lit(run)))
    return table.read()


def snapshot_ward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ward dimension by snapshotting the initial map list and each later revision."""
    ward_ids = checkpoint(wards.delivered_wards(read_raw(spark, data_dir)))
    history = KeyedTable(
        spark, create_scratch_dir(spark, "snp_dim_ward"), wards.WARD_HISTORY_KEY
    )
    for revisions in (read_maps(spark, data_dir), read_map_versions(spark, data_dir)):
        history.upsert(
            wards.ward_history_changes(history.read_if_exists(), ward_ids, revisions)
        )
    dimension = wards.ward_dimension(history.read())
    publish_views({"dim_ward": dimension})
    # Cast to string because year 9999 is outside the timestamp range of pandas and many other clients.
    return dimension.withColumn(
        "valid_to", substring_index(col("valid_to").cast("string"), ".", 1)
    )


def join_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to all current rows of the revised ward dimension in effect at its creation time."""
    raw = read_raw(spark, data_dir)
    revisions = read_map_versions(spark, data_dir)
    dimension = wards.ward_dimension(
        wards.ward_history_changes(None, wards.delivered_wards(raw), revisions)
    )
    return wards.ward_matches(staging.current_requests(raw, ["ward_id"]), dimension)


def snapshot_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lifecycle history by backfilling prior loads, then upserting the last load."""
    raw = read_raw(spark, data_dir)
    last_run_time = staging.last_load_time(raw)
    prior_loads, last_load = split_loads(raw, last_run_time)
    history = KeyedTable(
        spark, create_scratch_dir(spark, "snp_service_requests"), lifecycle.HISTORY_KEY
    )

    def build_last_snapshot() -> DataFrame:
        return checkpoint(
            staging.current_requests(
                staging.deliveries_for_batch_keys(raw, last_load),
                lifecycle.RECORDED_COLUMNS,
            )
        )

    _, snapshot = run_concurrently(
        spark,
        lambda: history.upsert(lifecycle.replay_lifecycle(prior_loads)),
        build_last_snapshot,
    )
    history.upsert(lifecycle.lifecycle_changes(history.read(), snapshot, last_run_time))
    return history.read()


def scd2_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version requests by change time, backfilling prior loads and then upserting the last load."""
    raw = read_raw(spark, data_dir)
    history = KeyedTable(
        spark, create_scratch_dir(spark, "request_versions"), lifecycle.HISTORY_KEY
    )
    for deliveries in split_loads(raw, staging.last_load_time(raw)):
        history.upsert(
            lifecycle.modification_changes(history.read_if_exists(), deliveries)
        )
    return history.read()


def fct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the request fact table."""
    return overwrite_table(
        read_star(spark, data_dir).fact, create_scratch_dir(spark, "fct_requests")
    )


def fct_requests_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the initial loads, then apply all changes since its high-water mark."""
    raw = read_raw(spark, data_dir)
    maps = read_maps(spark, data_dir)
    initial_loads, _ = split_loads(raw, FIRST_RUN_END)
    output_dir = create_scratch_dir(spark, "fct_requests")
    update_by_high_water_mark(initial_loads, maps, output_dir, run=1)
    return update_by_high_water_mark(raw, maps, output_dir, run=2).select(
        "sr_number",
        "status",
        "ward_map_key",
        "street_address",
        "created_date_key",
        "closed_date_key",
        "created_date",
        "last_modified_date",
        "closed_date",
        "resolution_time_hours",
        "written_by_run",
    )


def star_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fact table to all dimensions and publish the result as the `request_report` table."""
    return publish_table(
        read_star(spark, data_dir).export(),
        "request_report",
        create_scratch_dir(spark, "export"),
    )


def monthly_summary_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly summary from the initial loads, then apply later loads incrementally."""
    summary = MonthlySummary(spark, create_scratch_dir(spark, "monthly_summary"))
    for run, deliveries in enumerate(
        split_loads(read_raw(spark, data_dir), FIRST_RUN_END), start=1
    ):
        summary.apply(deliveries, f"run-{run}")
    return summary.read()
