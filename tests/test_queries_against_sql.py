"""Every query whose result SQL can state, against that SQL: on sample data, awkward data and no data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.compare import assert_matches_sql
from wardworks.analyses import queries as analyses
from wardworks.expected_sql import expected_sql
from wardworks.models import queries as models
from wardworks.plans import queries as plans
from wardworks.quality import queries as quality
from wardworks.sources import queries as sources
from wardworks.streaming import queries as streaming

QUERIES = [
    plans.warehouse_build,
    plans.refresh_incremental,
    plans.refresh_restart,
    plans.refresh_bulk_file,
    plans.refresh_bulk_parquet,
    plans.empty_batch_skip,
    plans.refresh_ward_maps,
    plans.refresh_by_modification_time,
    plans.warehouse_bootstrap,
    plans.warehouse_serve,
    plans.withdraw_failed_loads,
    models.stg_requests,
    models.latest_requests,
    models.dim_location,
    models.dim_service_type,
    models.dim_location_incremental,
    models.snapshot_ward,
    models.join_point_in_time,
    models.snapshot_requests,
    models.scd2_timestamp,
    models.fct_requests,
    models.fct_requests_incremental,
    models.star_export,
    models.monthly_summary_incremental,
    sources.source_json_records,
    sources.source_paged_api,
    sources.source_csv_tolerant,
    sources.csv_rejected_lines,
    sources.csv_header_drift,
    sources.source_parquet_by_name,
    sources.source_file_dispatch,
    sources.sink_append_by_name,
    sources.watermark_upsert,
    quality.quality_report,
    quality.check_ingestion,
    quality.check_unique,
    quality.check_failing_rows,
    quality.check_relationships,
    quality.cast_failures,
    quality.column_profile,
    quality.api_schema_drift,
    quality.ward_map_coverage,
    quality.surrogate_key_drift,
    quality.batch_merge_audit,
    quality.load_freshness,
    quality.cursor_missed_changes,
    quality.export_reconciliation,
    analyses.resolution_trend,
    analyses.resolution_percentiles,
    analyses.slowest_areas,
    analyses.closure_survival,
    analyses.repeat_complaints,
    analyses.window_repeat_flag,
    analyses.repeat_episodes,
    analyses.duplicate_flag_agreement,
    analyses.top_repeat_addresses,
    analyses.recurrence_after_completion,
    analyses.redistricting_shift,
    analyses.ward_reassignment_flows,
    analyses.redistricting_daily_rates,
    analyses.open_backlog_daily,
    analyses.backlog_aging,
    analyses.calendar_activity,
    analyses.volume_rollup,
    analyses.demand_by_weekday_hour,
    analyses.origin_mix_yearly,
    analyses.daily_volume_spikes,
    analyses.requests_as_of,
    analyses.status_transitions,
    analyses.reopened_requests,
    analyses.nearby_repeats,
    analyses.fill_missing_area,
    analyses.hotspot_clusters,
    analyses.duplicate_chain_roots,
    analyses.incident_components,
    streaming.refresh_streaming,
    streaming.stream_api_ingest,
    streaming.stream_parent_match,
    streaming.stream_ward_daily_volume,
    streaming.stream_open_backlog,
    streaming.stream_repeat_sessions,
    streaming.stream_quality_monitor,
]

# The incrementally kept summary must equal one made from scratch.
SQL_NAME_OVERRIDES = {"monthly_summary_incremental": "monthly_summary"}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    """The comparisons of the selected queries. Small Spark jobs mostly wait, so several run at a time."""

    def compare(query):
        sql = expected_sql(SQL_NAME_OVERRIDES.get(query.__name__, query.__name__))
        for data_dir in (sample_dir, awkward_dir, empty_dir):
            assert_matches_sql(query(spark, data_dir), sql, data_dir)

    selected = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {query: pool.submit(compare, query) for query in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_its_sql(comparisons, query):
    comparisons[query].result()
