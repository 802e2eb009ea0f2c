"""SparkSession configuration for the project's jobs. None of these settings affect results."""

from pyspark.sql import SparkSession

from wardworks.storage.scratch import create_scratch_dir

DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    # Staging 39 columns generates one method too large for the JVM to compile; beyond this size Spark splits it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Split skewed partitions in shuffle joins, even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A refresh compiles a few hundred classes, and a streaming query reuses them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A long-running stream would otherwise retain the checkpoints of every micro-batch until it stops.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    app_name: str = "wardworks", master: str | None = None, **overrides: str
) -> SparkSession:
    """Create a tuned SparkSession whose checkpoints are cleaned up when it ends.

    The master, resource settings and `spark.checkpoint.dir` normally come from `spark-submit`.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONFIG, **overrides}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark.sparkContext.setCheckpointDir(create_scratch_dir(spark, "checkpoints"))
    return spark
