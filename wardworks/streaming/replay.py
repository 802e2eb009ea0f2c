"""Replay a stored table through a streaming job to test the job on known data."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from wardworks.storage import paths
from wardworks.storage.scratch import create_scratch_dir
from wardworks.storage.tables import build_parquet_options
from wardworks.streaming.landing import Landing

_MIN_FILES_PER_BATCH = 4


def replay[Result](
    df: DataFrame, job: Callable[[Landing, str], Result], num_batches: int = 3
) -> Result:
    """Feed `df` to `job` as files, out of order, and return the final result. All data is written to scratch space.

    The job stops after the first batch and is restarted for the rest, simulating successive daily runs.
    """
    spark = df.sparkSession
    staging_dir = f"{create_scratch_dir(spark, 'outbox')}/files"
    output_dir = create_scratch_dir(spark, "stream")
    rows_per_file = math.ceil(df.count() / (num_batches * _MIN_FILES_PER_BATCH))
    is_second_run = pmod(xxhash64(df.columns[0]), lit(num_batches)) > 0
    splits = {"first": df.filter(~is_second_run), "later": df.filter(is_second_run)}
    # These files are read only once, so dictionary encoding is not worth the cost.
    options = build_parquet_options(df) | {"parquet.enable.dictionary": "false"}
    # A single write with `partitionBy` would sort every task's rows just to separate the two splits.
    for split, split_df in splits.items():
        split_df.write.options(maxRecordsPerFile=rows_per_file, **options).parquet(
            f"{staging_dir}/{split}"
        )

    files = (
        spark.read.schema(df.schema)
        .parquet(*(paths.literal(f"{staging_dir}/{split}") for split in splits))
        .inputFiles()
    )
    landing = Landing(
        spark, create_scratch_dir(spark, "landing"), len(files) // num_batches + 1
    )
    for split in splits:
        paths.rename(spark, f"{staging_dir}/{split}", f"{landing.folder}/{split}")
        result = job(landing, output_dir)
    return result
