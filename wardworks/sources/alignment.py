"""Align batches with arbitrary columns, column order and types to the raw table schema."""

import logging
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import md5
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from wardworks.operators.frames import literal_rows, union_all
from wardworks.schemas import REQUEST_COLUMNS, REQUEST_KEY
from wardworks.storage import paths

_log = logging.getLogger(__name__)


def _cast_to_string_sql(column: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType | ArrayType | MapType):
        return f"to_json({column}, map('ignoreNullFields', 'false'))"
    return f"cast({column} AS STRING)"


def align_to_raw(
    batch: DataFrame, keep: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Select the columns in `keep`, followed by the declared columns cast to strings.

    Declared names are matched case-insensitively, using the first occurrence of a duplicate name. Missing
    declared columns are filled with nulls, and nested values are serialized to JSON. Undeclared columns are
    dropped with a warning, or raise `ValueError` if `strict` is set.
    """
    undeclared = [
        name
        for name in batch.columns
        if name.lower() not in REQUEST_COLUMNS and name not in keep
    ]
    if undeclared and strict:
        raise ValueError(f"Undeclared columns: {', '.join(undeclared)}")
    if undeclared:
        _log.warning("Dropping undeclared columns: %s", ", ".join(undeclared))

    positional_aliases = [f"_{index}" for index in range(len(batch.columns))]
    cast_exprs: dict[str, str] = {}
    for alias, field in zip(positional_aliases, batch.schema, strict=True):
        cast_exprs.setdefault(
            field.name.lower(), _cast_to_string_sql(alias, field.dataType)
        )
    passthrough_exprs = [
        f"{positional_aliases[batch.columns.index(name)]} AS `{name}`" for name in keep
    ]
    declared_exprs = [
        f"{cast_exprs.get(name, 'cast(NULL AS STRING)')} AS {name}"
        for name in REQUEST_COLUMNS
    ]
    return batch.toDF(*positional_aliases).selectExpr(
        *passthrough_exprs, *declared_exprs
    )


def read_parquet_by_name(spark: SparkSession, locations: Iterable[str]) -> DataFrame:
    """Read Parquet files and directories recursively into the raw columns, without losing any file's values.

    Files are grouped by schema, so they may differ in columns, column order and types. Hive-style
    `name=value` directories become partition columns, as usual.
    """
    batches = [
        batch for location in locations for batch in _read_by_schema(spark, location)
    ]
    return union_all(
        map(align_to_raw, batches or [literal_rows(spark, [], f"{REQUEST_KEY} string")])
    )


def _read_by_schema(spark: SparkSession, location: str) -> Iterator[DataFrame]:
    files = spark.read.load(
        paths.literal(location), "binaryFile", recursiveFileLookup=True
    ).inputFiles()
    root_depth = paths.to_uri(spark, location).replace(":///", ":/").count("/")
    file_groups = defaultdict(list)
    for file, schema_digest in _read_schema_digests(spark, files):
        dir_parts = unquote(file).replace(":///", ":/").split("/")[:-1]
        partition_cols = []
        while len(dir_parts) > root_depth + 1 and re.match(r"[^=]+=", dir_parts[-1]):
            partition_cols.append(dir_parts.pop().partition("=")[0])
        file_groups[
            schema_digest,
            "/".join(dir_parts) if partition_cols else None,
            *partition_cols,
        ].append(paths.literal(unquote(file)))
    for (_, base_path, *_), file_paths in file_groups.items():
        yield (
            spark.read.option("basePath", base_path) if base_path else spark.read
        ).parquet(*file_paths)


def _read_schema_digests(
    spark: SparkSession, files: Sequence[str]
) -> list[tuple[str, str]]:
    """Return (file, schema digest) pairs. Parquet footers are read on the executors."""
    if len(files) <= 1:
        return [(file, "") for file in files]

    # This function references nothing from this package, so executors do not need the package installed.
    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            resolved_paths = map(FileSystem.from_uri, batch["file"].to_pylist())
            schemas = (
                pq.read_schema(path, filesystem=fs).remove_metadata()
                for fs, path in resolved_paths
            )
            yield batch.append_column(
                "schema", [schema.serialize().to_pybytes() for schema in schemas]
            )

    files_df = spark.createDataFrame(pa.table({"file": files})).repartition(
        spark.sparkContext.defaultParallelism
    )
    schemas_df = files_df.mapInArrow(read_footers, "file string, schema binary")
    return sorted(schemas_df.select("file", md5("schema")).collect())
