"""Read and write manually maintained seed data."""

from pyspark.sql import DataFrame, SparkSession

from wardworks.models.wards import WardMap, ward_maps
from wardworks.schemas import WARD_MAP_SCHEMA
from wardworks.storage import paths


def read_ward_map_csv(spark: SparkSession, path: str) -> list[WardMap]:
    """Load a `map_version,effective_from,effective_to` CSV file, failing on a mismatched header or malformed value."""
    reader = spark.read.schema(WARD_MAP_SCHEMA).options(
        header="true", enforceSchema="false", mode="FAILFAST"
    )
    return ward_maps(reader.csv(paths.literal(str(path)), escape='"'))


def write_ward_map_csv(ward_maps_df: DataFrame, path: str) -> None:
    """Write ward maps as CSV that can be edited and reloaded with `read_ward_map_csv`."""
    writer = ward_maps_df.write.option(
        "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    writer.csv(
        str(path),
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
