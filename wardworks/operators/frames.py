"""Utilities for creating, combining and evaluating DataFrames."""

import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

ROWS_PER_PARTITION = 500_000

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def literal_array(rows: Iterable[Sequence[Any]], schema: str | StructType) -> Column:
    """Convert a small set of rows, such as config values or metrics, to a literal array of structs."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows], default=str
    )
    return from_json(lit(rows_json), ArrayType(struct_type))


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame that can be scanned without a Python worker."""
    return spark.range(0, 1, numPartitions=1).select(
        inline(literal_array(rows, schema))
    )


def repartition_if_needed(rows: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a scan with too few splits for the available cores. Use before expensive per-row work."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        not rows.isStreaming and rows.rdd.getNumPartitions() * 2 < parallelism
    )
    return rows.repartition(parallelism, *unique_key) if needs_repartition else rows


@contextmanager
def shuffles_sized_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily raise the initial shuffle partition count to fit `rows` rows. AQE coalesces small partitions.

    Does nothing if the session already has enough partitions or sets its own initial partition count.
    """
    required_partitions = math.ceil(rows / ROWS_PER_PARTITION)
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    should_override = (
        required_partitions > configured_partitions
        and spark.conf.get(_INITIAL_PARTITIONS, None) is None
    )
    try:
        if should_override:
            spark.conf.set(_INITIAL_PARTITIONS, required_partitions)
        yield
    finally:
        if should_override:
            spark.conf.unset(_INITIAL_PARTITIONS)


def with_column_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column. A one-element explode blocks predicate pushdown, which would evaluate it twice."""
    return rows.withColumn(name, value).withColumn(name, explode(array(name)))


def scalar(rows: DataFrame, aggregate: Column) -> Any:
    """Compute a single aggregate over all rows and return its value."""
    return rows.agg(aggregate).first()[0]


def distinct_values(rows: DataFrame, period: Column) -> list[Any]:
    """Collect the sorted distinct values of a low-cardinality calendar column, such as a year."""
    return sorted(value for (value,) in rows.select(period).distinct().collect())


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so straggler tasks do not leave the cluster idle.

    Returns the results in argument order. Exceptions are raised only after all actions have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
