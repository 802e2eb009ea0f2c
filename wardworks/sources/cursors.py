"""Manage the control table of incremental extraction cursors.

A cursor is the latest creation or modification time fetched so far, in the API's format. It is compared as a string.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from wardworks.functions.dates import timestamp_ntz_lit
from wardworks.operators.frames import literal_rows, scalar
from wardworks.operators.joins import broadcast_if_small
from wardworks.operators.merge import upsert
from wardworks.schemas import CURSOR_SCHEMA
from wardworks.storage.scratch import checkpoint
from wardworks.storage.tables import Table

# The dataset loaded into the warehouse.
DATASET = "service_requests"

# Starting point for extraction when a dataset has no stored cursor.
DEFAULT_CURSOR = "2026-08-20T00:00:00.000"


def _cursor_or_default(stored_cursor: Column, default: str) -> Column:
    return when(stored_cursor != "", stored_cursor).otherwise(default)


def read_cursor(
    control_df: DataFrame | None, dataset: str, default: str = DEFAULT_CURSOR
) -> str:
    """Return the dataset's cursor, or `default` if the table, row or value is missing."""
    if control_df is None:
        return default
    return scalar(
        control_df.filter(col("dataset_name") == dataset),
        _cursor_or_default(F.max("last_run_date"), default),
    )


def upsert_cursor(
    control_table: Table, dataset: str, cursor: str, run_time: datetime
) -> None:
    """Upsert one dataset's cursor."""
    cursor_df = literal_rows(
        control_table.spark, [(dataset, cursor, run_time)], CURSOR_SCHEMA
    )
    control_table.replace(
        upsert(control_table.read(), cursor_df, ["dataset_name"])
        if control_table.exists()
        else cursor_df
    )


def advance_cursors(
    control_table: Table,
    records_df: DataFrame,
    run_time: datetime,
    default: str = DEFAULT_CURSOR,
) -> DataFrame:
    """Advance each dataset's cursor to its latest `created_date`, and report the action taken per dataset."""
    control_df = (
        control_table.read()
        if control_table.exists()
        else literal_rows(control_table.spark, [], CURSOR_SCHEMA)
    )
    cursor = _cursor_or_default(col("last_run_date"), default)
    created_after_cursor = when(col("created_date") > cursor, col("created_date"))
    fetch_stats_df = (
        records_df.join(broadcast_if_small(control_df), "dataset_name", "left")
        .groupBy("dataset_name")
        .agg(
            count(created_after_cursor).alias("fetched_rows"),
            F.max(created_after_cursor).alias("newest"),
        )
    )
    has_new_records = col("newest").isNotNull()
    action = (
        when(~has_new_records, "kept")
        .when(col("last_run_date").isNull(), "inserted")
        .otherwise("updated")
    )
    report_df = checkpoint(
        control_df.join(fetch_stats_df, "dataset_name", "full").select(
            "dataset_name",
            cursor.alias("cursor_before"),
            coalesce("fetched_rows", lit(0)).alias("fetched_rows"),
            coalesce("newest", "last_run_date").alias("last_run_date"),
            when(has_new_records, timestamp_ntz_lit(run_time))
            .otherwise(col("updated_at"))
            .alias("updated_at"),
            action.alias("upsert_action"),
        )
    )
    control_table.replace(
        report_df.filter(col("last_run_date").isNotNull()).select(*CURSOR_SCHEMA.names)
    )
    return report_df
