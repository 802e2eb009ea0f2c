"""Reports on warehouse contents, used to verify job runs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit, nullif, when

from wardworks.functions.dates import timestamp_ntz_lit
from wardworks.models.dimensions import LOCATION, SERVICE_TYPE
from wardworks.models.staging import stage
from wardworks.operators.frames import union_all
from wardworks.plans.warehouse import Warehouse
from wardworks.schemas import REQUEST_KEY
from wardworks.sources.cursors import DATASET, read_cursor

MODEL_KEYS = {
    "ward_map_versions": "map_version",
    "stg_requests": REQUEST_KEY,
    "snp_dim_ward": "ward_map_key",
    "snp_service_requests": REQUEST_KEY,
    "dim_ward": "ward_map_key",
    "dim_date": "date_key",
    LOCATION.name: LOCATION.key,
    SERVICE_TYPE.name: SERVICE_TYPE.key,
    "fct_requests": REQUEST_KEY,
}


def model_sizes(warehouse: Warehouse) -> DataFrame:
    """Return the row count and distinct key count of each published model."""
    return union_all(
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(MODEL_KEYS[name]).alias("distinct_keys"),
        )
        for name, df in warehouse.models().items()
    )


def stored_requests(warehouse: Warehouse, *extra_columns: Column) -> DataFrame:
    """Return each request's main fact columns, service type and location, with dimension placeholders as null."""
    placeholders = {**SERVICE_TYPE.matched_on, **LOCATION.matched_on}
    dimension_columns = ("sr_type", "community_area_id", "zip_code")
    return (
        warehouse.star()
        .requests()
        .select(
            REQUEST_KEY,
            "status",
            *(
                nullif(name, lit(placeholders[name])).alias(name)
                for name in dimension_columns
            ),
            "ward_map_key",
            "created_date",
            "last_modified_date",
            "closed_date",
            "resolution_time_hours",
            *extra_columns,
        )
    )


def merge_actions(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Return `stored_requests` with the `merge_action` applied to each row by the refresh at `run_time`."""
    run_ts = timestamp_ntz_lit(run_time)
    action = when(col("first_loaded_at") == run_ts, "inserted").when(
        col("loaded_at") == run_ts, "updated"
    )
    return stored_requests(warehouse, action.otherwise("kept").alias("merge_action"))


def with_audit_counts(requests: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the `raw_deliveries` and `history_versions` counts for each request."""
    staged = stage(warehouse.raw.read(), [REQUEST_KEY])
    deliveries = staged.groupBy(REQUEST_KEY).agg(count("*").alias("raw_deliveries"))
    versions = (
        warehouse.request_history.read()
        .groupBy(REQUEST_KEY)
        .agg(count("*").alias("history_versions"))
    )
    with_counts = requests.join(deliveries, REQUEST_KEY, "left").join(
        versions, REQUEST_KEY, "left"
    )
    return with_counts.fillna(0, ["raw_deliveries", "history_versions"])


def request_audit_trail(warehouse: Warehouse, dataset: str = DATASET) -> DataFrame:
    """Return delivery and version counts per request with the stored cursor, to verify that retries are idempotent."""
    audit = with_audit_counts(
        warehouse.fact.read().select(REQUEST_KEY, "status", "last_modified_date"),
        warehouse,
    )
    return audit.withColumn(
        "stored_cursor", lit(read_cursor(warehouse.cursors.read_if_exists(), dataset))
    )


def rollback_effects(previous_fact: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Label each request in `previous_fact` as 'removed', 'reverted' or 'kept' by a rollback, and add audit counts."""
    new_id = col("delivery_id")
    old_id = col("earlier_delivery")
    effect = (
        when(new_id.isNull(), "removed")
        .when(new_id != old_id, "reverted")
        .otherwise("kept")
        .alias("withdrawal")
    )
    previous_ids = previous_fact.select(REQUEST_KEY, new_id.alias("earlier_delivery"))
    joined = previous_ids.join(warehouse.fact.read(), REQUEST_KEY, "left")
    report = joined.select(
        REQUEST_KEY,
        effect,
        "status",
        "ward_map_key",
        "last_modified_date",
        "closed_date",
    )
    return with_audit_counts(report, warehouse)
