"""Queries that run the batch jobs against a data directory, each using a new temporary warehouse."""

import uuid
from contextlib import suppress
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from wardworks.inputs import (
    FIRST_RUN_END,
    RUN_TIME,
    export_files,
    mirrored_source,
    read_map_versions,
    read_maps,
    read_raw,
    read_table,
    split_loads,
    table_path,
)
from wardworks.models.lifecycle import replay_lifecycle
from wardworks.models.staging import last_load_time
from wardworks.models.wards import latest_edition
from wardworks.operators.frames import literal_rows, run_concurrently
from wardworks.operators.joins import join_sparse
from wardworks.plans import jobs, repairs, reports
from wardworks.plans.serving import PublishedStar
from wardworks.plans.warehouse import Warehouse
from wardworks.schemas import REQUEST_KEY
from wardworks.sources.seeds import read_ward_map_csv, write_ward_map_csv
from wardworks.storage.scratch import create_scratch_dir

_DAY = timedelta(days=1)

_RUN_LOG_SCHEMA = (
    "run_no int, cursor_before string, fetched_rows long, outcome string, "
    "cursor_after string, raw_rows long, fact_rows long"
)
_BOOTSTRAP_SCHEMA = (
    "sr_number string, status string, sr_type string, community_area_id int, zip_code string, ward_map_key string, "
    "created_date timestamp_ntz, last_modified_date timestamp_ntz, closed_date timestamp_ntz, "
    "resolution_time_hours long, written_by_run int, history_versions long"
)


class _InjectedFailure(Exception):
    """Raised to simulate a job failure when testing recovery."""


def _inject_failure_after(last_step: jobs.Step | None, step: jobs.Step) -> None:
    if step == last_step:
        raise _InjectedFailure(step)


def starting_warehouse(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, datetime]:
    """Build a warehouse from the raw table and cursors in `data_dir` and return it with its next daily run time."""
    raw = read_raw(spark, data_dir)
    warehouse = Warehouse(spark, create_scratch_dir(spark, "warehouse"))
    maps, last_loaded_at, _ = run_concurrently(
        spark,
        lambda: read_maps(spark, data_dir),
        lambda: last_load_time(raw),
        lambda: warehouse.cursors.replace(
            read_table(spark, data_dir, "watermark_control")
        ),
    )
    built_at = max(RUN_TIME, last_loaded_at or RUN_TIME)
    jobs.build_warehouse(raw, maps, warehouse.folder, built_at)
    return warehouse, built_at + _DAY


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial build and return the row count and distinct key count of each published model."""
    folder = create_scratch_dir(spark, "warehouse")
    seed_path = f"{folder}/ward_map_versions.csv"
    write_ward_map_csv(read_table(spark, data_dir, "ward_map_versions"), seed_path)
    jobs.build_warehouse(
        read_raw(spark, data_dir), read_ward_map_csv(spark, seed_path), folder, RUN_TIME
    )
    return reports.model_sizes(Warehouse(spark, folder))


def refresh_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one daily refresh and return the stored requests with their merge actions."""
    warehouse, run_time = starting_warehouse(spark, data_dir)
    jobs.refresh_from_api(
        spark, mirrored_source(spark, data_dir), warehouse.folder, run_time
    )
    return reports.merge_actions(warehouse, run_time)


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry a daily refresh through two injected failures and return delivery and version counts per request."""
    warehouse, run_time = starting_warehouse(spark, data_dir)
    for last_step in (jobs.Step.RAW_APPENDED, jobs.Step.FACT_MERGED, None):
        source = mirrored_source(spark, data_dir)
        with suppress(_InjectedFailure):
            jobs.refresh_from_api(
                spark,
                source,
                warehouse.folder,
                run_time,
                partial(_inject_failure_after, last_step),
            )
    return reports.request_audit_trail(warehouse)


def refresh_bulk_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports and return the stored requests with their merge actions."""
    (warehouse, run_time), files = run_concurrently(
        spark,
        partial(starting_warehouse, spark, data_dir),
        partial(export_files, spark, data_dir),
    )
    if files:
        jobs.refresh_from_files(spark, files, warehouse.folder, run_time)
    return reports.merge_actions(warehouse, run_time)


def refresh_bulk_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the Parquet upload and return the stored requests with their merge actions."""
    warehouse, run_time = starting_warehouse(spark, data_dir)
    jobs.refresh_from_files(
        spark, [table_path(data_dir, "upload_requests")], warehouse.folder, run_time
    )
    return reports.merge_actions(warehouse, run_time)


def empty_batch_skip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two daily refreshes against unchanged API data and return the run log."""
    warehouse, first_run_time = starting_warehouse(spark, data_dir)
    source = mirrored_source(spark, data_dir)
    run_log = []
    for run_no, run_time in enumerate([first_run_time, first_run_time + _DAY], start=1):
        result = jobs.refresh_from_api(spark, source, warehouse.folder, run_time)
        row_counts = run_concurrently(
            spark, warehouse.raw.read().count, warehouse.fact.read().count
        )
        run_log.append(
            (
                run_no,
                result.cursor_before,
                result.rows,
                result.outcome,
                result.cursor_after,
                *row_counts,
            )
        )
    return literal_rows(spark, run_log, _RUN_LOG_SCHEMA)


def refresh_ward_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest edition of the ward maps and return the requests whose ward key changed."""
    warehouse, run_time = starting_warehouse(spark, data_dir)
    before = warehouse.fact.read().select(
        REQUEST_KEY, "created_date", col("ward_map_key").alias("old_key")
    )
    jobs.apply_ward_maps(
        spark,
        latest_edition(read_map_versions(spark, data_dir)),
        warehouse.folder,
        run_time,
    )
    # Only rows written by this job can differ, so compare just those to avoid shuffling the whole fact table.
    written_rows = warehouse.fact.read_labelled(warehouse.fact.labels()[-1])
    after = written_rows.select(REQUEST_KEY, col("ward_map_key").alias("new_key"))
    return join_sparse(before, after, [REQUEST_KEY]).filter(
        ~col("old_key").eqNullSafe(col("new_key"))
    )


def refresh_by_modification_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a daily refresh that also fetches updates to old requests; return the stored requests and new cursor."""
    warehouse, run_time = starting_warehouse(spark, data_dir)
    source = replace(
        mirrored_source(spark, data_dir), cursor_column="last_modified_date"
    )
    result = jobs.refresh_from_api(spark, source, warehouse.folder, run_time)
    return reports.merge_actions(warehouse, run_time).withColumn(
        "stored_cursor", lit(result.cursor_after)
    )


def warehouse_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a warehouse from the CSV exports, catch up from the API and return the stored requests."""
    warehouse = Warehouse(spark, create_scratch_dir(spark, "warehouse"))
    api_run_time = RUN_TIME + _DAY
    inputs = (
        export_files(spark, data_dir),
        mirrored_source(spark, data_dir),
        read_maps(spark, data_dir),
    )
    jobs.bootstrap_warehouse(spark, *inputs, warehouse.folder, (RUN_TIME, api_run_time))
    if not warehouse.fact.exists():
        return literal_rows(spark, [], _BOOTSTRAP_SCHEMA)
    run_no = when(col("merge_action") == "kept", 1).otherwise(2)
    requests = reports.merge_actions(warehouse, api_run_time).withColumn(
        "written_by_run", run_no
    )
    return reports.with_audit_counts(requests, warehouse).drop(
        "merge_action", "raw_deliveries"
    )


def warehouse_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a warehouse, run another load and query the resolution trend through its persistent catalog views."""
    raw = read_raw(spark, data_dir)
    maps = read_maps(spark, data_dir)
    folder = create_scratch_dir(spark, "warehouse")
    namespace = f"wardworks_{uuid.uuid4().hex}"
    location = f"{folder}/catalog".replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE SCHEMA {namespace} LOCATION '{location}'")
    jobs.build_warehouse(split_loads(raw, FIRST_RUN_END)[0], maps, folder, RUN_TIME)
    Warehouse(spark, folder).publish(namespace)
    jobs.build_warehouse(raw, maps, folder, RUN_TIME + _DAY)
    return PublishedStar.in_namespace(spark, namespace).resolution_trend()


def withdraw_failed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the loads that contain null request keys and return the effect on each request."""
    raw = read_raw(spark, data_dir)
    warehouse = Warehouse(spark, create_scratch_dir(spark, "warehouse"))
    built_at = max(RUN_TIME, last_load_time(raw) or RUN_TIME)
    warehouse.request_history.upsert(replay_lifecycle(raw))
    jobs.build_warehouse(raw, read_maps(spark, data_dir), warehouse.folder, built_at)
    previous_fact = warehouse.fact.read()
    result = repairs.roll_back_failed_loads(spark, warehouse.folder, built_at + _DAY)
    gate_columns = {
        "gate_before": lit(result.gate_before),
        "gate_after": lit(result.gate_after),
    }
    return reports.rollback_effects(previous_fact, warehouse).withColumns(gate_columns)
