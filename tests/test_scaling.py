"""Tests for shuffles, materialization and recomputation in the jobs, using synthetic requests."""

import re
from contextlib import contextmanager

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from tests.support.compare import assert_same_rows, get_executed_plan
from tests.support.rows import at, column, deliveries, create_df
from wardworks.analyses.nearby import find_nearby_repeats
from wardworks.models import staging
from wardworks.models.wards import WardMap
from wardworks.plans import repairs, warehouse
from wardworks.plans.queries import refresh_ward_maps
from wardworks.quality.ledger import CheckLedger
from wardworks.storage.partitioned import PartitionedTable, Partitioning
from wardworks.storage.scratch import materialize
from wardworks.storage.tables import KeyedTable, Table
from wardworks.streaming import feeds, landing, monitors

MAPS = [WardMap("M", at("2020-01-01"))]


@contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the physical plans of the actions run in the block."""

    def get_recent_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(50)
        )
        return {
            run.executionId(): run
            for run in map(executions.apply, range(executions.size()))
        }

    plans = []
    baseline_id = max(get_recent_executions(), default=-1)
    yield plans
    plans.extend(
        run.physicalPlanDescription()
        for run_id, run in get_recent_executions().items()
        if run_id > baseline_id
    )


def set_up_landing(spark, tmp_path, *rows):
    deliveries(spark, *rows).coalesce(1).write.mode("append").parquet(
        str(tmp_path / "landing")
    )
    return landing.Landing(spark, tmp_path / "landing"), str(tmp_path / "output")


def test_restate_matching_copies_unaffected_rows_without_shuffle(spark, tmp_path):
    table = PartitionedTable(
        spark, tmp_path, ["id", "version"], Partitioning("period", col("year"))
    )
    schema = "id int, version int, year int"
    table.upsert(
        create_df(
            spark,
            [(1, 1, 2020), (1, 2, 2021), (2, 1, 2020), (None, 1, 2020), (3, 1, 2022)],
            schema,
        )
    )
    table.upsert(create_df(spark, [(3, 1, 2023), (1, 3, 2024)], schema))
    with executed_plans(spark) as plans:
        table.restate_matching(
            create_df(spark, [(1,)], "id int"),
            "id",
            create_df(spark, [(1, 1, 2025)], schema),
        )
    assert_same_rows(
        table.read().drop("period"),
        [(1, 1, 2025), (2, 1, 2020), (None, 1, 2020), (3, 1, 2023)],
    )
    write_plans = [plan for plan in plans if "WriteFiles" in plan]
    assert write_plans
    assert not any("hashpartitioning" in plan for plan in write_plans)


def test_tables_are_compressed_with_zstandard(spark, tmp_path):
    Table(spark, tmp_path).append(spark.range(10).coalesce(1))
    (file,) = tmp_path.glob("*/*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_merge_materializes_only_requests_with_duplicate_keys(
    spark, tmp_path, monkeypatch
):
    materialized_counts = []

    def spy_materialize(df, space):
        materialized_df = materialize(df, space)
        if "street_address" in materialized_df.columns:
            materialized_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(warehouse, "materialize", spy_materialize)
    store = warehouse.Warehouse(spark, tmp_path)
    store.set_ward_maps(MAPS)
    batch_df = deliveries(
        spark,
        *[{"status": "Open"}] * 40,
        {"sr_number": " R0", "status": "Done"},
        {"sr_number": " "},
    )
    store.merge(batch_df.coalesce(1), warehouse.Load(at("2027-01-01"), "first"))
    assert column(store.fact.read(), "status") == ["DONE"] + ["OPEN"] * 39
    assert materialized_counts == [1]


def test_restore_raw_sorts_only_tied_deliveries(spark, tmp_path):
    tied_rows = [
        {"sr_number": number, "status": status}
        for number, status in (("A", "c"), ("A ", "a"), ("A", "b"))
    ]
    landing_zone, output_dir = set_up_landing(
        spark, tmp_path, {"status": "z"}, *tied_rows, {"status": "y"}
    )
    repairs.restore_raw(spark, landing_zone.folder, output_dir, at("2027-01-01"))
    assert column(
        warehouse.Warehouse(spark, output_dir).raw.read(), "status", "delivery_id"
    ) == list("zyabc")


def test_staging_uses_whole_stage_codegen_only_for_narrow_projections(spark, tmp_path):
    landing_zone, _ = set_up_landing(spark, tmp_path, {"state": " west "}, {})
    raw_df = spark.read.parquet(str(landing_zone.folder))
    assert get_executed_plan(staging.stage(raw_df)).startswith("Project")
    assert get_executed_plan(staging.stage(raw_df).select("status")).startswith(
        "*(1) Project"
    )
    assert_same_rows(staging.stage(raw_df), staging.stage_in_plain_sql(raw_df))


def test_micro_batch_self_join_does_not_recompute_stateful_operator(spark, tmp_path):
    (landing_zone, output_dir), plans = set_up_landing(spark, tmp_path, {}, {}), []

    def capture_self_join_plan(batch_df, label):
        plans.append(
            get_executed_plan(batch_df.join(batch_df.select("sr_number"), "sr_number"))
        )

    landing.catch_up(
        landing_zone.stream().groupBy("sr_number").count(),
        output_dir,
        capture_self_join_plan,
    )
    assert plans
    assert all(
        "AdaptiveSparkPlan" in plan and "StateStore" not in plan for plan in plans
    )


def test_daily_volume_scales_shuffle_partitions_with_batch_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "wardworks.operators.frames.ROWS_PER_PARTITION", 2, raising=False
    )
    landing_args = set_up_landing(
        spark, tmp_path, *[{"ward": "1", "created_date": "2024-01-01"}] * 26
    )
    original_conf = spark.conf.getAll
    with executed_plans(spark) as plans:
        volume_df = monitors.ward_daily_volume(*landing_args, MAPS)
    assert_same_rows(volume_df.select("requests", "deliveries"), [(26, 26)])
    assert any(
        re.search(r"hashpartitioning\(.*sr_number#\d+, 13\)", plan) for plan in plans
    )
    assert spark.conf.getAll == original_conf


def test_backlog_skips_lookup_for_requests_that_were_never_open(
    spark, tmp_path, monkeypatch
):
    lookup_keys = []
    original_restate = PartitionedTable.restate

    def spy_restate(table, keys, *args, **kwargs):
        lookup_keys.extend(column(keys, "sr_number"))
        original_restate(table, keys, *args, **kwargs)

    monkeypatch.setattr(PartitionedTable, "restate", spy_restate)
    backlog_df = monitors.live_backlog(
        *set_up_landing(spark, tmp_path, {"status": "Open"}, {"status": "Completed"})
    )
    assert_same_rows(backlog_df.select("open_requests"), [(1,)])
    assert lookup_keys == ["R0"]


def test_find_nearby_repeats_scales_shuffle_partitions_with_row_count(
    spark, monkeypatch
):
    monkeypatch.setattr(
        "wardworks.operators.frames.ROWS_PER_PARTITION", 1, raising=False
    )
    base_row = {"sr_type": "T", "x_coordinate": "5", "y_coordinate": "5"}
    raw_df = deliveries(
        spark,
        *(
            base_row | {"street_address": day, "created_date": f"2024-01-0{day}"}
            for day in "123"
        ),
    )
    with executed_plans(spark) as plans:
        assert column(find_nearby_repeats(staging.stage(raw_df)), "neighbours") == [
            1,
            2,
        ]
    assert any(
        re.search(r"hashpartitioning\(sr_type.*period#\w+, 12\)", plan)
        for plan in plans
    )


def test_parquet_statistics_are_omitted_for_non_key_string_columns(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"])
    table.upsert(
        create_df(
            spark, [("a", "x", 1), ("b", None, 2)], "id string, note string, size int"
        ).coalesce(1)
    )
    (file,) = tmp_path.glob("*/*.parquet")
    column_stats = [
        pq.read_metadata(file).row_group(0).column(index).statistics
        for index in range(3)
    ]
    assert [bool(stats and stats.has_min_max) for stats in column_stats] == [
        True,
        False,
        True,
    ]
    assert_same_rows(table.read().filter("note = 'x'"), [("a", "x", 1)])
    assert_same_rows(table.read().filter("note IS NULL"), [("b", None, 2)])


def test_reassigned_requests_are_listed_without_shuffling_fact_table(
    spark, awkward_dir
):
    reassigned_df = refresh_ward_maps(spark, awkward_dir)
    threshold_key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(threshold_key, -1)
    try:
        assert "hashpartitioning" not in get_executed_plan(reassigned_df.select("*"))
    finally:
        spark.conf.unset(threshold_key)


def test_parent_matches_deduplicates_redeliveries_without_state_store(spark, tmp_path):
    parent = {"sr_number": "P", "created_date": "2024-03-30"}
    child = {"sr_number": "C", "parent_sr_number": "P", "created_date": "2024-04-01"}
    relinked = parent | {"parent_sr_number": "Q"}
    redated = parent | {"created_date": "2024-03-31"}
    for batch in (
        [child, child],
        [parent, parent, child],
        [relinked, redated, child, child | {"sr_number": "D"}],
    ):
        matches_df = feeds.parent_matches(*set_up_landing(spark, tmp_path, *batch))
    expected = [(sr_number, days * 86400) for sr_number in "CD" for days in (1, 2)]
    assert_same_rows(matches_df.select("sr_number", "lag_seconds"), expected)
    assert not (tmp_path / "output/_stream_checkpoint/state").exists()


def test_duplicate_count_shuffles_only_candidate_keys(spark, tmp_path, monkeypatch):
    first_batch_df = deliveries(
        spark, *[{}] * 40, {"sr_number": "R0"}, {"sr_number": " R1"}
    )
    shuffled_keys = []
    original_repartition = type(first_batch_df).repartition

    def spy_repartition(df, *keys):
        shuffled_keys.append(sorted(set(column(df, "number", "number"))))
        return original_repartition(df, *keys)

    raw_table = Table(spark, tmp_path / "raw")
    raw_table.append(first_batch_df, "first")
    raw_table.append(
        deliveries(
            spark, {"sr_number": "R0"}, {"sr_number": "R2"}, {"sr_number": "new"}
        ),
        "second",
    )
    monkeypatch.setattr(type(first_batch_df), "repartition", spy_repartition)
    totals = CheckLedger(spark, f"{tmp_path}/ledger").totals(raw_table)
    assert (totals.raw_keys_repeated, totals.keys_repeated) == (2, 3)
    assert shuffled_keys == [["R0", "R1"], ["R0", "R2"]]
