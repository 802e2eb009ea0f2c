"""Read a landing zone as a stream and run streaming queries over all available data."""

import json
import threading
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from wardworks.models.staging import STAGED_COLUMNS, stage
from wardworks.operators.frames import literal_rows
from wardworks.schemas import RAW_SCHEMA
from wardworks.storage import paths
from wardworks.storage.scratch import scratch_space

# Without a watermark, state would outgrow the heap. These defaults apply unless the session overrides them.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


class CheckpointMismatchError(RuntimeError):
    """Raised when a job's output was written with another checkpoint, whose batch IDs refer to different rows."""


@dataclass(frozen=True)
class Landing:
    """A directory of incoming Parquet files, with a limit on the number of files per micro-batch."""

    spark: SparkSession
    folder: str
    files_per_batch: int = 1000

    def stream(self, schema: StructType = RAW_SCHEMA) -> DataFrame:
        """Read the incoming files as a streaming DataFrame."""
        reader = self.spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.option("recursiveFileLookup", "true").parquet(str(self.folder))

    def staged(self, columns: Collection[str] = STAGED_COLUMNS) -> DataFrame:
        """Return the stream of raw deliveries with the staging transformations applied."""
        return stage(self.stream(), columns)


def catch_up(
    rows: DataFrame,
    output_dir: str,
    write_batch: Callable[[DataFrame, str], None],
    cached: bool = True,
) -> None:
    """Process all available data, passing each micro-batch and its label to `write_batch`.

    A batch replayed after a failure keeps its label, so labelled table writes happen exactly once. This only holds
    for a single checkpoint, so the query ID is stored with the output and any other ID is rejected.
    If no data has ever arrived, `write_batch` receives one empty batch so that the job's tables are created.

    Aggregations run in update mode and emit only the changed groups. Each batch is materialized to scratch files
    that `write_batch` reads in the caller's session, because the stream's session has adaptive query execution
    disabled and self-joining a persisted batch re-runs the stateful operators. A stateless stream that writes each
    batch in a single action can pass `cached=False`.
    """
    spark = rows.sparkSession
    checkpoint_dir = f"{output_dir}/_stream_checkpoint"
    query_id_dir = f"{output_dir}/_stream_id"

    def read_query_id() -> str | None:
        metadata_path = f"{checkpoint_dir}/metadata"
        return (
            json.loads(paths.read_bytes(spark, metadata_path))["id"]
            if paths.exists(spark, metadata_path)
            else None
        )

    if paths.children(spark, query_id_dir) not in ([], [read_query_id()]):
        raise CheckpointMismatchError(
            f"{output_dir} was not written under {checkpoint_dir}; restore that or use a new folder"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not paths.children(spark, query_id_dir):
            paths.write_bytes(spark, f"{query_id_dir}/{read_query_id()}", b"")
        with scratch_space(spark, "batch") as scratch_dir:
            if cached:
                # Spark commits state only if the batch is fully computed, even when its table writes are already done.
                batch_df.write.parquet(f"{scratch_dir}/rows")
                batch_df = spark.read.schema(batch_df.schema).parquet(
                    paths.literal(f"{scratch_dir}/rows")
                )
            write_batch(batch_df, f"batch-{batch_id}")

    writer = (
        rows.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    query = _start_query(spark, writer.trigger(availableNow=True))
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not paths.children(spark, f"{checkpoint_dir}/commits"):
        write_batch(literal_rows(spark, [], rows.schema), "empty")


def _start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with the state store defaults, then restore the session config. The query keeps its own copy."""
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in _STATE_STORE_CONFIG if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, _STATE_STORE_CONFIG[key])
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
