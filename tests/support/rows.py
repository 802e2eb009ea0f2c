"""Helpers for building small test DataFrames."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardworks.schemas import RAW_SCHEMA

at = datetime.fromisoformat


def create_df(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries. Missing dictionary keys become nulls."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def deliveries(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a raw DataFrame from partial rows. By default, each row is a distinct request in the same load."""
    defaults = (
        {"delivery_id": n, "loaded_at": at("2024-01-01"), "sr_number": f"R{n}"}
        for n in range(len(rows))
    )
    return create_df(
        spark,
        [default | row for default, row in zip(defaults, rows, strict=True)],
        RAW_SCHEMA,
    )


def column(df: DataFrame, name: str, order_by: str = "sr_number") -> list:
    """Collect a column's values into a list, sorted by the `order_by` column."""
    return [row[0] for row in df.orderBy(order_by).select(name).collect()]


def list_files(directory: str | Path) -> set[Path]:
    """Return all files under a directory, recursively."""
    return {path for path in Path(directory).rglob("*") if path.is_file()}
