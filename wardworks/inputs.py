"""Input readers for the built-in queries. A data directory holds one Parquet table per name."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardworks import schemas
from wardworks.functions.dates import timestamp_ntz_lit
from wardworks.models.staging import current_requests
from wardworks.models.star import Star, build_star
from wardworks.models.wards import WardMap, ward_maps
from wardworks.operators.frames import repartition_if_needed
from wardworks.sources.api import ApiSource, TableBackedApi
from wardworks.sources.csv_exports import ParsedExports, parse_exports, write_lines
from wardworks.storage.scratch import create_scratch_dir

# Fixed run timestamp, so that query results are reproducible.
RUN_TIME = datetime(2027, 1, 1)

# The incremental queries treat records loaded before this time as their initial load.
FIRST_RUN_END = datetime(2026, 1, 1)

_SCHEMAS = {
    "raw_requests": schemas.RAW_SCHEMA,
    "api_records": schemas.API_RECORD_SCHEMA,
    "export_lines": schemas.EXPORT_LINE_SCHEMA,
    "ward_map_versions": schemas.WARD_MAP_SCHEMA,
    "ward_map_edits": schemas.WARD_MAP_EDIT_SCHEMA,
    "watermark_control": schemas.CURSOR_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in the data directory: the file or directory `<name>.parquet`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory, using its declared schema if it has one."""
    reader = spark.read
    return (reader.schema(_SCHEMAS[name]) if name in _SCHEMAS else reader).parquet(
        table_path(data_dir, name)
    )


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw request records."""
    return read_table(spark, data_dir, "raw_requests")


def read_requests(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the current state of each request: its number, its three timestamps and the given columns."""
    return current_requests(read_raw(spark, data_dir), columns)


def read_maps(spark: SparkSession, data_dir: str) -> list[WardMap]:
    """Read the active list of ward maps."""
    return ward_maps(read_table(spark, data_dir, "ward_map_versions"))


def read_map_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all versions of the ward map list. Rows from the active version have a null `edited_at`."""
    active_df = read_table(spark, data_dir, "ward_map_versions")
    return read_table(spark, data_dir, "ward_map_edits").unionByName(
        active_df, allowMissingColumns=True
    )


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Build the star schema from all raw records."""
    return build_star(read_raw(spark, data_dir), read_maps(spark, data_dir))


def read_api_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the mirrored API records without parsing them."""
    return repartition_if_needed(
        read_table(spark, data_dir, "api_records"), "record_id"
    )


def mirrored_source(spark: SparkSession, data_dir: str) -> ApiSource:
    """Create a service request source backed by the mirrored API records. The mirror accepts any token."""
    return ApiSource(TableBackedApi(read_api_records(spark, data_dir)), token="mirror")


def read_exports(spark: SparkSession, data_dir: str) -> ParsedExports:
    """Read and parse the CSV exports."""
    return parse_exports(read_table(spark, data_dir, "export_lines"))


def export_files(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Write the CSV exports to a scratch directory and return their paths, keyed by name."""
    return write_lines(
        read_table(spark, data_dir, "export_lines"),
        f"{create_scratch_dir(spark, 'exports')}/files",
    )


def split_loads(
    raw_df: DataFrame, cutoff: datetime | None
) -> tuple[DataFrame, DataFrame]:
    """Split raw records into those loaded before the cutoff and those loaded at or after it."""
    is_before_cutoff = col("loaded_at") < timestamp_ntz_lit(cutoff)
    return raw_df.filter(is_before_cutoff), raw_df.filter(~is_before_cutoff)
