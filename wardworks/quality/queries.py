"""Run checks and audits on a data directory. Reports and quarantined rows are written to scratch space."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardworks.inputs import (
    FIRST_RUN_END,
    read_exports,
    read_maps,
    read_raw,
    read_api_records,
    read_requests,
    read_star,
    read_table,
    split_loads,
)
from wardworks.models.staging import KEY_AND_TIMES, stage
from wardworks.operators.frames import repartition_if_needed
from wardworks.quality import audits, checks, gate, profile, reconciliation, suite
from wardworks.schemas import REQUEST_KEY
from wardworks.sources.cursors import DATASET, read_cursor
from wardworks.sources.json_records import valid_records
from wardworks.storage.scratch import materialize, create_scratch_dir
from wardworks.storage.tables import overwrite_table

_log = logging.getLogger(__name__)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the warehouse checks on the raw, staged, fact and dimension tables."""
    results = suite.check_warehouse(
        read_raw(spark, data_dir), read_star(spark, data_dir)
    )
    report = overwrite_table(results, create_scratch_dir(spark, "quality_report"))
    if checks.has_errors(report):
        _log.warning(
            "Checks of error severity failed; they have the outcome 'error' in the report"
        )
    return report


def check_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion gate's outcome for each batch and for the whole raw table."""
    return gate.ingestion_report(read_raw(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate request keys that trigger the uniqueness warning."""
    return audits.duplicate_requests(
        repartition_if_needed(read_raw(spark, data_dir), "delivery_id")
    )


def check_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deliveries that violate a row-level rule, one row per violation."""
    failures = checks.failing_rows(
        stage(read_raw(spark, data_dir), suite.CHECKED_COLUMNS), suite.ROW_RULES
    )
    report = failures.select(
        "delivery_id", "rule_name", "severity", REQUEST_KEY, "loaded_at"
    )
    return overwrite_table(report, create_scratch_dir(spark, "failing_rows"))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows with orphaned date, dimension or parent request keys."""
    tables = read_star(spark, data_dir).tables()
    foreign_keys = [check.column for check in suite.FACT_REFERENCES]
    tables[suite.FACT] = materialize(
        tables[suite.FACT].select(REQUEST_KEY, *foreign_keys)
    )
    return checks.find_broken_references(tables, suite.FACT_REFERENCES, REQUEST_KEY)


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw values that fail to parse, and quarantine their deliveries unchanged."""
    invalid_deliveries = audits.unparsable_deliveries(read_raw(spark, data_dir))
    return audits.unparsable_values(
        overwrite_table(invalid_deliveries, create_scratch_dir(spark, "quarantine"))
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, blanks, padding, cardinality and most frequent value of every raw column."""
    return profile.profile_columns(
        repartition_if_needed(read_raw(spark, data_dir), "delivery_id")
    )


def api_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields in the API records with the declared columns."""
    return profile.schema_drift(read_api_records(spark, data_dir))


def ward_map_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ward map coverage by year, with the reasons requests are unmatched."""
    return audits.map_coverage(
        read_requests(spark, data_dir, "ward_id"), read_maps(spark, data_dir)
    )


def surrogate_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate keys that would change if the initial dimensions were rebuilt from all deliveries."""
    raw = read_raw(spark, data_dir)
    initial_loads, _ = split_loads(raw, FIRST_RUN_END)
    return audits.key_drift(initial_loads, raw)


def batch_merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new requests, updates, redeliveries, late-arriving versions and rows without a key per batch."""
    return audits.load_audit(read_raw(spark, data_dir))


def load_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag in hours between source changes and warehouse ingestion per batch."""
    return audits.load_freshness(read_raw(spark, data_dir))


def cursor_missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-arriving and updated requests that a creation-time cursor will never fetch."""
    records = read_api_records(spark, data_dir).filter(col("dataset_name") == DATASET)
    cursor = read_cursor(read_table(spark, data_dir, "watermark_control"), DATASET)
    parsed_records = valid_records(records, [*KEY_AND_TIMES, "status"])
    return reconciliation.missed_changes(
        parsed_records, cursor, read_requests(spark, data_dir, "status")
    )


def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the CSV exports with the stored requests."""
    stored = read_requests(spark, data_dir, *reconciliation.COMPARED_COLUMNS)
    return reconciliation.reconcile_exports(
        read_exports(spark, data_dir).accepted(), stored
    )
