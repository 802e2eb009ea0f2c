"""Queries that read each source from a data directory. Batches are landed in scratch space."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace

from wardworks.inputs import (
    RUN_TIME,
    export_files,
    mirrored_source,
    read_exports,
    read_api_records,
    read_table,
    table_path,
)
from wardworks.operators.frames import run_concurrently
from wardworks.sources.alignment import align_to_raw, read_parquet_by_name
from wardworks.sources.api import land_incremental
from wardworks.sources.cursors import advance_cursors, read_cursor
from wardworks.sources.json_records import parse_records, valid_records
from wardworks.sources.uploads import land_accepted, land_files, quarantine_rejected
from wardworks.storage.scratch import create_scratch_dir
from wardworks.storage.tables import Table, overwrite_table, format_time_label


def source_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the API's valid JSON records in the raw schema."""
    return overwrite_table(
        valid_records(read_api_records(spark, data_dir)),
        create_scratch_dir(spark, "landing"),
    )


def source_paged_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the records after the stored cursor, each with its fetch position and page offset."""
    source = mirrored_source(spark, data_dir)
    cursor = read_cursor(
        read_table(spark, data_dir, "watermark_control"), source.dataset
    )
    landed_df = land_incremental(
        spark,
        source,
        cursor,
        create_scratch_dir(spark, "landing"),
        format_time_label(RUN_TIME),
    )
    return landed_df.select(
        "record_id",
        "fetch_position",
        "page_offset",
        "sr_number",
        "created_date",
        "status",
    )


def source_csv_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the valid lines of the CSV exports in the raw schema."""
    return land_accepted(
        read_exports(spark, data_dir),
        create_scratch_dir(spark, "landing"),
        format_time_label(RUN_TIME),
    )


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines rejected by a CSV load and return them with their rejection reasons."""
    return quarantine_rejected(
        read_exports(spark, data_dir),
        create_scratch_dir(spark, "landing"),
        format_time_label(RUN_TIME),
    )


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export's missing, duplicate and undeclared columns, with the number of loaded rows affected."""
    return read_exports(spark, data_dir).header_drift()


def source_parquet_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed Parquet upload into the raw table's columns, cast to strings."""
    return read_parquet_by_name(spark, [table_path(data_dir, "upload_requests")])


def source_file_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the CSV exports and the upload together, and report each file's format, counts and quality gate outcome."""
    # Prefix the names during landing, since an export's name may collide with the upload's.
    files = {
        f"export/{name}": path for name, path in export_files(spark, data_dir).items()
    }
    files["upload/upload_requests"] = table_path(data_dir, "upload_requests")
    inventory_df = land_files(
        spark, files, create_scratch_dir(spark, "landing"), format_time_label(RUN_TIME)
    ).inventory
    return inventory_df.withColumn(
        "source_name", regexp_replace("source_name", r"^\w+/", "")
    )


def sink_append_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the API records, CSV exports and upload, append them to a new raw table, and return its rows."""
    base_dir = create_scratch_dir(spark, "raw")
    readers = {
        "api": lambda: valid_records(read_api_records(spark, data_dir)).drop(
            "record_id", "dataset_name"
        ),
        "csv": lambda: read_exports(spark, data_dir)
        .accepted()
        .drop("file_name", "line_no"),
        "upload": lambda: read_table(spark, data_dir, "upload_requests"),
    }

    def land_source(name: str) -> DataFrame:
        return overwrite_table(readers[name](), f"{base_dir}/landing/{name}")

    raw_table = Table(spark, f"{base_dir}/raw_requests")
    for name, batch_df in zip(
        readers,
        run_concurrently(spark, *(partial(land_source, name) for name in readers)),
        strict=True,
    ):
        raw_table.append(
            align_to_raw(batch_df).select(lit(name).alias("source_name"), "*"),
            label=name,
        )
    return raw_table.read()


def watermark_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance each dataset's cursor from the API records, and report its value before and after."""
    control_table = Table(spark, create_scratch_dir(spark, "watermark_control"))
    control_table.replace(read_table(spark, data_dir, "watermark_control"))
    records_df = parse_records(read_api_records(spark, data_dir), ["created_date"])
    return advance_cursors(control_table, records_df, RUN_TIME)
