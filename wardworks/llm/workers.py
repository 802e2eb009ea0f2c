"""Helpers for running this package's Python code on executors in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from wardworks.llm.arrays import batch_slices
from wardworks.storage.shipping import ship_package

# Bytes of text that a task processes at a time. A single longer text is processed whole.
SLICE_BYTES = 4 << 20


def iter_slices(values: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Split a string or list array into slices of approximately `slice_bytes` bytes."""
    if pa.types.is_list(values.type):
        return batch_slices(
            pc.list_value_length(values).fill_null(0).to_numpy(), slice_bytes // 4
        )
    return batch_slices(pc.binary_length(values).fill_null(0).to_numpy(), slice_bytes)


def apply_to_column(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to a column in slices. The function is broadcast, so each worker loads its model only once."""
    ship_package(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_slices(batch, slice_bytes):
                yield broadcast_func.value(batch[chunk])

    return arrow_udf(process_batches, return_type)(column)


def map_slices(
    docs: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Run `mapInArrow` with batches sliced to approximately `slice_bytes` bytes of the `text` column."""
    ship_package(docs.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(
            batch[chunk]
            for batch in batches
            for chunk in iter_slices(batch["text"], slice_bytes)
        )

    return docs.mapInArrow(process_batches, schema)
