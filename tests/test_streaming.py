"""Tests for streaming job restarts and micro-batch replay, using synthetic records."""

import shutil
from datetime import date
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import assert_same_rows, run_sql
from tests.support.rows import at, column, deliveries, create_df
from wardworks.expected_sql import expected_sql
from wardworks.models.wards import WardMap
from wardworks.plans.warehouse import Warehouse
from wardworks.schemas import API_RECORD_SCHEMA
from wardworks.streaming import feeds, ingest, landing, monitors, refresh
from wardworks.streaming.queries import stream_dedup_deliveries
from wardworks.streaming.replay import replay

MAPS = [WardMap("M", at("2020-01-01"))]


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Run a job once per batch, failing the last batch between write and commit so that Spark replays it."""
    landing_zone = landing.Landing(spark, tmp_path / "landing")
    output_dir = str(tmp_path / "output")
    delivery_ids = count()

    def catch_up_and_fail(stream, folder, write_batch, **options):
        def write_and_fail(batch, label):
            write_batch(batch, label)
            raise OSError("lost before the commit")

        landing.catch_up(stream, folder, write_and_fail, **options)

    def append_batch(batch):
        df = (
            deliveries(
                spark, *({"delivery_id": next(delivery_ids)} | row for row in batch)
            )
            if isinstance(batch, list)
            else batch
        )
        df.coalesce(1).write.mode("append").parquet(str(landing_zone.folder))

    def run_job(job, *batches):
        for batch in batches[:-1]:
            append_batch(batch)
            job(landing_zone, output_dir)
        append_batch(batches[-1])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost before the commit"
        ):
            for module in (feeds, ingest, monitors, refresh):
                patch.setattr(module, "catch_up", catch_up_and_fail)
            job(landing_zone, output_dir)
        return job(landing_zone, output_dir)

    return run_job


def state(sr_number, status, modified_at, **overrides):
    return {
        "sr_number": sr_number,
        "status": status,
        "last_modified_date": modified_at,
        **overrides,
    }


def test_warehouse_refresh_applies_each_batch_exactly_once(spark, run, tmp_path):
    job = partial(
        refresh.refresh_from_landing, maps=MAPS, clock=lambda: at("2027-01-01")
    )
    checks_passed = run(
        job,
        [
            state("A", "Completed", "2024-02-01", sr_type="Tree"),
            state("B", "Open", "2024-01-01"),
        ],
        [
            state("A", "Open", "2024-01-01"),
            state("B", "Canceled", "2024-03-01"),
            state(" ", "Open", None, sr_type="Alley"),
        ],
    )
    warehouse = Warehouse(spark, tmp_path / "output")
    assert column(warehouse.fact.read(), "status") == ["COMPLETED", "CANCELED"]
    assert column(warehouse.service_types.read(), "sr_type", "service_type_key") == [
        "TREE",
        "ALLEY",
    ]
    assert column(
        warehouse.request_history.read().filter("sr_number = 'B'"),
        "status",
        "valid_from",
    ) == [
        "OPEN",
        "CANCELED",
    ]
    assert [
        table.read().count()
        for table in (warehouse.raw, warehouse.quarantine, warehouse.quality_report)
    ] == [5, 1, 23]
    assert not checks_passed


def test_records_are_loaded_or_quarantined_exactly_once(spark, run):
    first_batch = create_df(
        spark,
        [(1, "d", '{"sr_number":" ","created_date":"b"}'), (2, "d", "{")],
        API_RECORD_SCHEMA,
    )
    second_batch = create_df(
        spark,
        [
            (3, "d", '{"created_date":"c"}'),
            (4, "d", '{"sr_number":1,"created_date":"a"}'),
        ],
        API_RECORD_SCHEMA,
    )
    assert_same_rows(
        run(ingest.ingest_records, first_batch, second_batch),
        [
            ("d", "loaded", 2, "a", "b"),
            ("d", "keyless", 1, "c", "c"),
            ("d", "malformed", 1, None, None),
        ],
    )


def test_change_feed_deduplicates_request_states(run):
    feed = run(
        feeds.change_feed,
        [state("A", "Completed", "2024-02-01"), state("B", None, None)],
        [
            state("A ", "completed", "2024-02-01T00:00:00"),
            state("A", "Open", "2001-01-01"),
            state("B", None, None),
            state(None, "", None),
        ],
    )
    assert_same_rows(
        feed.select("sr_number", "status", "delivery_id"),
        [("A", "COMPLETED", 0), ("B", None, 1), ("A", "OPEN", 3)],
    )


def test_children_match_parents_regardless_of_arrival_order(run):
    def make_request(sr_number, parent_sr_number, created_date):
        return {
            "sr_number": sr_number,
            "parent_sr_number": parent_sr_number,
            "created_date": created_date,
        }

    early_child = make_request("early", "P", "2024-03-31")
    parent = make_request("P", "P", "2024-03-01")
    matches = run(
        feeds.parent_matches,
        [
            early_child,
            make_request("too_late", "P", "2024-03-31 00:00:00.1"),
            make_request("Q", None, "2024-03-10 01:00:00.5"),
        ],
        [
            parent,
            parent,
            early_child,
            make_request("late", "Q", "2024-03-10 03:00:00"),
            make_request("before", "Q", "2024-03-09"),
        ],
    )
    assert_same_rows(
        matches.select("sr_number", "lag_seconds"),
        [("early", 30 * 86400), ("late", 7199)],
    )


def test_redelivered_request_counts_once_per_ward_and_day(run):
    record = {"sr_number": "A", "ward": "1", "created_date": "2024-01-01"}
    volume = run(
        partial(monitors.ward_daily_volume, maps=MAPS),
        [record],
        [record, record | {"ward": None}, record | {"sr_number": "B"}],
    )
    assert_same_rows(
        volume, [("1_M", date(2024, 1, 1), 2, 3), (None, date(2024, 1, 1), 1, 1)]
    )


def test_closed_and_reclassified_requests_are_removed_from_backlog_group(run):
    backlog = run(
        monitors.live_backlog,
        [
            state(sr_number, status, "2024-02-01", sr_type="Old")
            for sr_number, status in zip(
                "ABC", ["Open", "Open", "Completed"], strict=True
            )
        ],
        [
            state("A", "Completed", "2024-03-01"),
            state("B", "Open", "2024-02-01", duplicate="Y"),
            state("C", "Open", "2024-01-01"),
        ],
    )
    assert_same_rows(backlog, [(None, None, 1, 1, None)])


def test_late_arriving_request_merges_two_sessions(run):
    def make_requests_on_days(*days):
        return [
            {
                "sr_number": f"R{day}",
                "sr_type": "T",
                "street_address": "",
                "created_date": f"2024-01-{day:02d}",
            }
            for day in days
        ]

    assert_same_rows(
        run(
            monitors.repeat_sessions,
            make_requests_on_days(1, 2, 8, 9, 20),
            make_requests_on_days(5, 9),
        ),
        [("T", "", at("2024-01-01"), at("2024-01-09"), 5)],
    )


def test_quality_monitor_aggregates_load_across_batches(run):
    report = run(
        monitors.quality_monitor,
        [{"status": "Open"}],
        [{"status": None}, {"status": ""}, {"status": "Open"}],
    )
    results_by_rule = {
        row.rule_name: (row.deliveries, row.failure_rate, row.outcome)
        for row in report.collect()
    }
    assert len(results_by_rule) == report.count() == 6
    assert [
        results_by_rule[name]
        for name in ("status_missing", "area_missing", "key_missing")
    ] == [
        (4, 0.25, "error"),
        (4, 1.0, "warn"),
        (4, 0.0, "pass"),
    ]


def test_output_without_checkpoint_is_rejected_and_spark_conf_is_unchanged(
    spark, tmp_path
):
    landing_zone = landing.Landing(spark, tmp_path / "landing")
    original_conf = spark.conf.getAll
    deliveries(spark, {}).write.parquet(str(landing_zone.folder))
    feeds.change_feed(landing_zone, str(tmp_path / "output"))
    output_copy = shutil.copytree(
        tmp_path / "output",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("_stream_checkpoint"),
    )
    for job in (feeds.change_feed, partial(refresh.refresh_from_landing, maps=MAPS)):
        with pytest.raises(landing.CheckpointMismatchError):
            job(landing_zone, str(output_copy))
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "job", [feeds.parent_matches, monitors.live_backlog, monitors.repeat_sessions]
)
def test_batch_prunes_distant_quarter_partitions(spark, tmp_path, job):
    landing_zone = landing.Landing(spark, tmp_path / "landing")
    output_dir = tmp_path / "output"
    record = {"status": "Open", "sr_type": "T", "street_address": "X"}
    deliveries(spark, record | {"created_date": "2020-01-01"}).write.parquet(
        str(landing_zone.folder)
    )
    job(landing_zone, str(output_dir))
    # Deliberately corrupt the old quarter's file so that the batch fails if it reads that partition.
    (old_partition_file,) = output_dir.glob("*/*/*quarter=20201/*.parquet")
    old_partition_file.write_bytes(b"damaged")
    recent_batch = deliveries(
        spark, record | {"sr_number": "B", "created_date": "2024-01-01"}
    )
    recent_batch.write.mode("append").parquet(str(landing_zone.folder))
    job(landing_zone, str(output_dir))


def test_empty_landing_zone_produces_empty_result(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    assert monitors.live_backlog(
        landing.Landing(spark, tmp_path / "landing"), str(tmp_path / "output")
    ).isEmpty()


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_replayed_feed_keeps_one_delivery_per_state(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    feed = stream_dedup_deliveries(spark, data_dir)
    _, staged_rows = run_sql(
        f"SELECT {', '.join(feed.columns)} FROM ({expected_sql('stg_requests')})",
        data_dir,
    )
    assert set(feed.collect()) <= set(staged_rows)
    assert_same_rows(
        feed.drop("delivery_id"),
        {row[:-1] for row in staged_rows if row[0] is not None},
    )


def test_replay_writes_all_rows_in_two_batches_without_sorting(spark):
    source = spark.range(60).toDF("replayed_id")
    snapshots = []
    replay(
        source,
        lambda landing_zone, _: snapshots.append(
            spark.read.parquet(f"{landing_zone.folder}/*").collect()
        ),
    )
    assert 0 < len(snapshots[0]) < 60
    assert_same_rows(source, snapshots[1])

    spark._jsc.sc().listenerBus().waitUntilEmpty()
    recent_executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(10)
    )
    plans = (
        recent_executions.apply(index).physicalPlanDescription()
        for index in range(recent_executions.size())
    )
    write_plans = [
        plan for plan in plans if "replayed_id" in plan and "WriteFiles" in plan
    ]
    assert write_plans
    assert not any("Sort" in plan for plan in write_plans)
