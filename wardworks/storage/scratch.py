"""Scratch storage for intermediate results, kept in the shared checkpoint directory to survive executor loss."""

import ctypes
import gc
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardworks.storage import paths

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, creating one under Spark's warehouse directory if none is configured."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_dir
    if not checkpoint_dir:
        checkpoint_dir = _create_dir(
            spark, spark.conf.get("spark.sql.warehouse.dir"), "scratch"
        )
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a directory under the shared checkpoint directory. It is deleted when the application exits."""
    return _create_dir(spark, shared_folder(spark), purpose)


def _create_dir(spark: SparkSession, parent_dir: str, purpose: str) -> str:
    new_dir = f"{parent_dir.rstrip('/')}/wardworks-{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = paths.get_fs_and_path(spark, new_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return new_dir


@contextmanager
def scratch_space(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new scratch directory and delete it when the block exits."""
    scratch_dir = create_scratch_dir(spark, purpose)
    try:
        yield scratch_dir
    finally:
        fs, hadoop_path = paths.get_fs_and_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger GC so Spark cleans up unused shuffle files and broadcasts. Its periodic GC runs only every 30 minutes."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def release_memory(spark: SparkSession) -> None:
    """Call `release_shuffles`, then return unused memory held by this process's allocators to the OS."""
    release_shuffles(spark)
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage. Use for narrow results that are read in full."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, space: str | None = None, **options: str) -> DataFrame:
    """Write a DataFrame to scratch Parquet and read it back. Use for wide results that benefit from column pruning."""
    spark = rows.sparkSession
    path = f"{space or create_scratch_dir(spark, 'rows')}/{uuid.uuid4().hex}"
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(paths.literal(path))
