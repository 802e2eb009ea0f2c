"""Streaming ingestion of JSON API records into a raw table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from wardworks.functions.logic import present
from wardworks.operators.frames import run_concurrently
from wardworks.schemas import API_RECORD_SCHEMA, REQUEST_COLUMNS, REQUEST_KEY
from wardworks.sources.json_records import parse_records
from wardworks.storage.tables import Table
from wardworks.streaming.landing import Landing, catch_up

LOADED = "loaded"


def ingest_records(landing: Landing, folder: str) -> DataFrame:
    """Append valid records to `<folder>/raw_records`, and malformed or keyless records to `<folder>/quarantine`.

    Returns the record count and creation time range per dataset and outcome, over everything written so far.
    """
    spark = landing.spark
    raw_table = Table(spark, f"{folder}/raw_records")
    quarantine_table = Table(spark, f"{folder}/quarantine")
    outcome = (
        when(~col("is_valid"), "malformed")
        .when(present(REQUEST_KEY), LOADED)
        .otherwise("keyless")
    )
    classified_df = parse_records(landing.stream(API_RECORD_SCHEMA)).withColumns(
        {"outcome": outcome, "body": when(outcome != LOADED, col("body"))}
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        valid_df = batch_df.filter(col("outcome") == LOADED).select(
            "record_id", "dataset_name", *REQUEST_COLUMNS
        )
        invalid_df = batch_df.filter(col("outcome") != LOADED).select(
            *API_RECORD_SCHEMA.names, "outcome", "created_date"
        )
        run_concurrently(
            spark,
            partial(raw_table.append, valid_df, label),
            partial(quarantine_table.append, invalid_df, label),
        )

    catch_up(classified_df, folder, write_batch)
    written_df = (
        raw_table.read()
        .withColumn("outcome", lit(LOADED))
        .unionByName(quarantine_table.read(), allowMissingColumns=True)
    )
    return written_df.groupBy("dataset_name", "outcome").agg(
        count("*").alias("records"),
        F.min("created_date").alias("min_created"),
        F.max("created_date").alias("max_created"),
    )
