"""Entry points that run each streaming job by replaying a table from a data directory in micro-batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardworks.inputs import read_maps, read_raw, read_table
from wardworks.plans.reports import stored_requests
from wardworks.plans.warehouse import Warehouse
from wardworks.streaming import feeds, monitors
from wardworks.streaming.ingest import ingest_records
from wardworks.streaming.landing import Landing
from wardworks.streaming.refresh import refresh_from_landing
from wardworks.streaming.replay import replay


def refresh_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a warehouse entirely from the stream and return its stored requests."""
    maps = read_maps(spark, data_dir)

    def refresh_warehouse(landing: Landing, output_dir: str) -> Warehouse:
        refresh_from_landing(landing, output_dir, maps)
        return Warehouse(spark, output_dir)

    return stored_requests(replay(read_raw(spark, data_dir), refresh_warehouse))


def stream_api_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the API records and return the loaded, keyless and malformed counts per dataset."""
    return replay(read_table(spark, data_dir, "api_records"), ingest_records)


def stream_dedup_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate deliveries and return one row per distinct request state."""
    return replay(read_raw(spark, data_dir), feeds.change_feed)


def stream_parent_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match duplicate requests to their parents, if created within 30 days after the parent."""
    return replay(read_raw(spark, data_dir), feeds.parent_matches)


def stream_ward_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request and delivery counts per ward and day after the final batch."""
    return replay(
        read_raw(spark, data_dir),
        partial(monitors.ward_daily_volume, maps=read_maps(spark, data_dir)),
    )


def stream_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open backlog per department and type after the final batch."""
    return replay(read_raw(spark, data_dir), monitors.live_backlog)


def stream_repeat_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repeat-complaint sessions after the final batch."""
    return replay(read_raw(spark, data_dir), monitors.repeat_sessions)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure rates per load and row-level rule after the final batch."""
    return replay(read_raw(spark, data_dir), monitors.quality_monitor)
