"""Streaming deduplication by key.

`dropDuplicates` shuffles every duplicate of a key to one task, whereas partial aggregation combines them before
the shuffle. An aggregation can also detect a new key: its earliest and latest batch timestamps are equal.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp


def track_keys(
    stream_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute running aggregates per key, with `is_new` true in the micro-batch where the key first appears."""
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("is_new")
    # In a streaming query, current_timestamp() is the batch timestamp, which Spark checkpoints and reuses on replay.
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(is_new, *aggregates)
    )


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each key once, in the micro-batch where it first appears, with aggregates over its rows in that batch."""
    return track_keys(stream_df, keys, *aggregates).filter("is_new").drop("is_new")
