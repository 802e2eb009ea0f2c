"""Request-level reconciliation between the warehouse and its sources."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, struct, when

from wardworks.functions.logic import holds, present
from wardworks.models.staging import change_time, current_requests
from wardworks.schemas import REQUEST_KEY

COMPARED_COLUMNS = (
    "status",
    "sr_type",
    "created_date",
    "last_modified_date",
    "closed_date",
    "street_address",
    "ward_id",
    "community_area_id",
)


def missed_changes(records: DataFrame, cursor: str, stored: DataFrame) -> DataFrame:
    """Return the API records to backfill: those the cursor skips that are missing or stale in the warehouse."""
    skipped_records = records.filter(~holds(col("created_date") > cursor))
    source = current_requests(
        skipped_records, ["status"], tie_breaks=["record_id"]
    ).select(
        REQUEST_KEY,
        "record_id",
        col("status").alias("source_status"),
        change_time().alias("source_changed_at"),
    )
    target = stored.select(
        REQUEST_KEY,
        lit(True).alias("is_stored"),
        col("status").alias("stored_status"),
        change_time().alias("stored_changed_at"),
    )
    is_newer = present("source_changed_at") & ~holds(
        col("source_changed_at") <= col("stored_changed_at")
    )
    finding = (
        when(~present("is_stored"), "never_loaded")
        .when(is_newer, "outdated")
        .alias("finding")
    )
    return (
        source.join(target, REQUEST_KEY, "left")
        .select(
            REQUEST_KEY,
            finding,
            *source.columns[1:],
            "stored_status",
            "stored_changed_at"
        )
        .filter(present("finding"))
    )


def reconcile_exports(export_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare the latest exported row with the stored row for each request on either side, listing changed columns."""
    compared_values = struct(*COMPARED_COLUMNS)
    latest_exports = current_requests(
        export_rows, COMPARED_COLUMNS, tie_breaks=["file_name", "line_no"]
    )
    exported = latest_exports.select(REQUEST_KEY, compared_values.alias("export"))
    export_row = col("export")
    stored_row = col("stored")
    changed_columns = concat_ws(
        ",",
        *(
            when(~export_row[name].eqNullSafe(stored_row[name]), name)
            for name in COMPARED_COLUMNS
        )
    )
    match_status = (
        when(stored_row.isNull(), "only_export")
        .when(export_row.isNull(), "only_stored")
        .when(changed_columns == "", "same")
        .otherwise("differs")
    )
    return exported.join(
        stored.select(REQUEST_KEY, compared_values.alias("stored")), REQUEST_KEY, "full"
    ).select(
        REQUEST_KEY,
        match_status.alias("verdict"),
        when(match_status == "differs", changed_columns).alias("changed_columns"),
        export_row["status"].alias("export_status"),
        stored_row["status"].alias("stored_status"),
    )
