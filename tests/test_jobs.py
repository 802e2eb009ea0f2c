"""Tests for the batch jobs and their CLI. All service requests and the API token are synthetic."""

import json
import re
import shutil
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import upper

from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
)
from tests.support.rows import at, column, deliveries, list_files, create_df
from wardworks import cli
from wardworks.expected_sql import expected_sql
from wardworks.inputs import read_maps, read_raw
from wardworks.models.wards import WardMap
from wardworks.plans import jobs, repairs, reports
from wardworks.plans.jobs import Outcome
from wardworks.plans.serving import PublishedStar
from wardworks.plans.warehouse import Warehouse
from wardworks.quality.suite import check_warehouse
from wardworks.schemas import API_RECORD_SCHEMA, RAW_SCHEMA
from wardworks.sources.api import ApiSource, TableBackedApi
from wardworks.sources.cursors import DATASET, DEFAULT_CURSOR, read_cursor
from wardworks.storage.tables import Table

MAPS = [
    WardMap("2015_MAP", at("2015-01-01"), at("2023-05-31 23:59:59")),
    WardMap("2023_MAP", at("2023-06-01")),
]
BUILT_AT = at("2027-01-01")
NEXT_DAY = BUILT_AT + timedelta(days=1)

EXISTING_RECORDS = [
    {
        "sr_number": "A",
        "status": "Open",
        "sr_type": "Pothole",
        "ward": "1",
        "community_area": "5",
        "created_date": "2026-09-01",
    },
    {
        "sr_number": "B",
        "status": "Open",
        "sr_type": "Tree",
        "ward": "2",
        "community_area": "6",
        "created_date": "2023-06-02",
    },
]
API_RECORDS = [
    EXISTING_RECORDS[0]
    | {
        "status": "Completed",
        "closed_date": "2026-09-03",
        "last_modified_date": "2026-09-03",
    },
    {
        "sr_number": "C",
        "status": "Open",
        "sr_type": "Alley",
        "ward": "3",
        "community_area": "1",
        "created_date": "2026-10-01",
    },
]


def source(spark, records):
    rows = [(n, DATASET, json.dumps(record)) for n, record in enumerate(records)]
    return ApiSource(
        TableBackedApi(create_df(spark, rows, API_RECORD_SCHEMA)), "made-up-token"
    )


def snapshot_tables(spark, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    tables = {
        name: table
        for name, table in vars(warehouse).items()
        if isinstance(table, Table) and table.exists()
    }
    return {
        name: sorted(map(repr, table.read().collect()))
        for name, table in tables.items()
    }


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("built")
    assert jobs.build_warehouse(
        deliveries(spark, *EXISTING_RECORDS), MAPS, warehouse_dir, BUILT_AT
    ).checks_passed
    return warehouse_dir


@pytest.fixture(scope="module")
def refreshed(spark, built, tmp_path_factory):
    warehouse_dir = shutil.copytree(
        built, tmp_path_factory.mktemp("refreshed") / "warehouse"
    )
    result = jobs.refresh_from_api(
        spark, source(spark, API_RECORDS), warehouse_dir, NEXT_DAY
    )
    assert result == jobs.RunResult(
        Outcome.LOADED, 2, True, DEFAULT_CURSOR, "2026-10-01"
    )
    return warehouse_dir


@pytest.fixture
def folder(built, tmp_path):
    return shutil.copytree(built, tmp_path / "warehouse")


def test_build_is_idempotent_and_publishes_all_models(spark, folder):
    before = snapshot_tables(spark, folder)
    jobs.build_warehouse(deliveries(spark, *EXISTING_RECORDS), MAPS, folder, NEXT_DAY)
    assert snapshot_tables(spark, folder) == before
    assert all(spark.catalog.tableExists(name) for name in reports.MODEL_KEYS)
    assert (
        spark.sql(
            "SELECT sr_type FROM fct_requests JOIN dim_service_type USING (service_type_key)"
        ).count()
        == 2
    )


def test_incremental_build_appends_new_deliveries_and_rejects_conflicting_inputs(
    spark, folder
):
    extended_df = deliveries(spark, *EXISTING_RECORDS, {"sr_number": "C"})
    with pytest.raises(ValueError, match="other ward maps"):
        jobs.build_warehouse(extended_df, MAPS[:1], folder, NEXT_DAY)
    for raw_df, error in (
        (extended_df, "not after"),
        (extended_df.filter("delivery_id > 0"), "already stored other rows"),
    ):
        with pytest.raises(ValueError, match=error):
            jobs.build_warehouse(raw_df, MAPS, folder, BUILT_AT)
    jobs.build_warehouse(extended_df, MAPS, folder, NEXT_DAY)
    warehouse = Warehouse(spark, folder)
    assert (
        column(warehouse.raw.read(), "sr_number")
        == column(warehouse.fact.read(), "sr_number")
        == ["A", "B", "C"]
    )


def test_refresh_updates_all_tables_and_preserves_surrogate_keys(spark, refreshed):
    warehouse = Warehouse(spark, refreshed)
    assert column(reports.merge_actions(warehouse, NEXT_DAY), "merge_action") == [
        "updated",
        "kept",
        "inserted",
    ]
    assert column(warehouse.service_types.read(), "sr_type", "service_type_key") == [
        "POTHOLE",
        "TREE",
        "ALLEY",
    ]
    assert column(warehouse.locations.read(), "community_area_id", "location_key") == [
        5,
        6,
        1,
    ]
    assert column(warehouse.raw.read(), "sr_number", "delivery_id") == [
        "A",
        "B",
        "A",
        "C",
    ]
    assert warehouse.ward_history.read().count() == 3 * len(MAPS)
    assert_same_rows(
        warehouse.request_history.read().select("sr_number", "valid_from", "valid_to"),
        [
            ("A", BUILT_AT, NEXT_DAY),
            ("A", NEXT_DAY, None),
            ("B", BUILT_AT, None),
            ("C", NEXT_DAY, None),
        ],
    )


@pytest.mark.parametrize(
    "failing_tables",
    [
        [
            "raw_requests",
            "dim_location",
            "fct_requests",
            "fact_tallies",
            "watermark_control",
        ],
        ["snp_dim_ward", "snp_service_requests", "quality_report"],
        ["delivered_numbers", "raw_tallies"],
    ],
    ids=["history_before_fact", "fact_before_history", "ledger"],
)
def test_retry_after_write_failures_matches_clean_run(
    spark, folder, refreshed, monkeypatch, failing_tables
):
    original_write = Table._write
    for failing_table in failing_tables:

        def write_or_fail(table, *args, failing_table=failing_table):
            if table.path.endswith(failing_table):
                raise OSError("disk full")
            original_write(table, *args)

        with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
            patch.setattr(Table, "_write", write_or_fail)
            jobs.refresh_from_api(spark, source(spark, API_RECORDS), folder, NEXT_DAY)
        assert not Warehouse(spark, folder).cursors.exists()

    updated_source = source(
        spark, [*API_RECORDS, {"sr_number": "D", "created_date": "2026-11-01"}]
    )
    jobs.refresh_from_api(spark, updated_source, folder, NEXT_DAY)
    assert snapshot_tables(spark, folder) == snapshot_tables(spark, refreshed)


def test_next_job_completes_interrupted_load(spark, folder, tmp_path):
    (tmp_path / "old.csv").write_text(
        "sr_number,status,created_date\nZ,Open,2019-01-01\n"
    )
    with pytest.raises(ZeroDivisionError):
        jobs.refresh_from_files(
            spark, [tmp_path / "old.csv"], folder, NEXT_DAY, progress=lambda step: 1 / 0
        )
    jobs.refresh_from_api(
        spark, source(spark, API_RECORDS), folder, NEXT_DAY + timedelta(days=1)
    )
    assert column(Warehouse(spark, folder).fact.read(), "sr_number") == [
        "A",
        "B",
        "C",
        "Z",
    ]


def test_last_modified_cursor_fetches_updates_to_old_requests(spark, folder):
    api_source = source(
        spark,
        [
            EXISTING_RECORDS[1]
            | {"status": "Canceled", "last_modified_date": "2026-12-24"}
        ],
    )
    assert (
        jobs.refresh_from_api(spark, api_source, folder, NEXT_DAY).outcome
        == Outcome.SKIPPED
    )
    result = jobs.refresh_from_api(
        spark, replace(api_source, cursor_column="last_modified_date"), folder, NEXT_DAY
    )
    assert result.cursor_after == "2026-12-24"
    assert column(Warehouse(spark, folder).fact.read(), "status") == [
        "OPEN",
        "CANCELED",
    ]
    assert (
        read_cursor(Warehouse(spark, folder).cursors.read(), DATASET) == DEFAULT_CURSOR
    )


def test_refresh_without_new_records_writes_no_files(spark, refreshed):
    files = list_files(refreshed)
    result = jobs.refresh_from_api(
        spark, source(spark, API_RECORDS), refreshed, NEXT_DAY + timedelta(days=1)
    )
    assert result == jobs.RunResult(
        Outcome.SKIPPED, 0, None, "2026-10-01", "2026-10-01"
    )
    assert list_files(refreshed) == files


def test_batch_with_null_key_is_rejected_without_changing_tables(spark, folder):
    before = snapshot_tables(spark, folder)
    result = jobs.refresh_from_api(
        spark,
        source(spark, [*API_RECORDS, {"created_date": "2026-12-01"}]),
        folder,
        NEXT_DAY,
    )
    assert (result.outcome, result.rows) == (Outcome.REFUSED, 3)
    assert snapshot_tables(spark, folder) == before


def test_rejected_file_can_be_corrected_and_loaded_with_same_run_time(
    spark, folder, tmp_path
):
    outcomes = []
    for sr_number in ("", "Z"):
        (tmp_path / "export.csv").write_text(f"sr_number,status\n{sr_number},Open\n")
        outcomes.append(
            jobs.refresh_from_files(
                spark, [tmp_path / "export.csv"], folder, NEXT_DAY
            ).outcome
        )
    assert outcomes == [Outcome.REFUSED, Outcome.LOADED]
    assert column(Warehouse(spark, folder).fact.read(), "sr_number") == ["A", "B", "Z"]


def test_rerunning_partial_load_with_corrected_file_raises(spark, folder, tmp_path):
    files = [tmp_path / "good.csv", tmp_path / "keyless.csv"]
    for file, sr_number in zip(files, ("Y", ""), strict=True):
        file.write_text(f"sr_number,status\n{sr_number},Open\n")
    for _ in range(2):
        assert jobs.refresh_from_files(
            spark, files, folder, NEXT_DAY
        ).refused_files == {str(files[1]): "null_keys"}
    files[1].write_text("sr_number,status\nZ,Open\n")
    with pytest.raises(ValueError, match="already stored other rows"):
        jobs.refresh_from_files(spark, files, folder, NEXT_DAY)
    assert column(Warehouse(spark, folder).raw.read(), "sr_number") == ["A", "B", "Y"]


def test_incremental_quality_checks_match_full_run_without_rescanning_earlier_loads(
    spark, tmp_path
):
    initial_records = [{"sr_number": key} for key in ("A", "A", "B", "C ", " ", None)]
    key_batches = [["A", "B", "C", " ", "D", "D"], ["B", "C", "E"]]
    jobs.build_warehouse(deliveries(spark, *initial_records), MAPS, tmp_path, BUILT_AT)
    warehouse = Warehouse(spark, tmp_path)
    previous_rows = []
    for day, keys in enumerate(key_batches, start=1):
        # Collect the earlier loads, then empty their files, so any check that rescans them gives a different result.
        previous_rows += warehouse.raw.read().collect()
        for file in (tmp_path / "raw_requests").rglob("*.parquet"):
            pq.write_table(pq.read_schema(file).empty_table(), file)
        records = [
            {"sr_number": key, "created_date": f"2026-10-0{day}", "latitude": "0"}
            for key in keys
        ]
        for _ in range(day):
            jobs.refresh_from_api(
                spark, source(spark, records), tmp_path, BUILT_AT + timedelta(days=day)
            )

    full_raw_df = create_df(
        spark, map(tuple, previous_rows + warehouse.raw.read().collect()), RAW_SCHEMA
    )
    assert_same_rows(
        warehouse.quality_report.read(), check_warehouse(full_raw_df, warehouse.star())
    )
    uniqueness_failures_df = warehouse.quality_report.read().filter(
        "check_kind = 'unique' AND failures > 0"
    )
    assert_same_rows(
        uniqueness_failures_df.select("table_name", "failures"),
        [("raw_requests", 5), ("stg_requests", 4)],
    )


def test_duplicate_fact_row_fails_quality_check(spark, folder):
    warehouse = Warehouse(spark, folder)
    warehouse.fact.upsert(
        warehouse.fact.read().union(warehouse.fact.read().filter("sr_number = 'A'")),
        "faulty",
    )
    assert not warehouse.check_and_publish()
    assert column(
        warehouse.quality_report.read().filter("outcome = 'error'"),
        "failures",
        "failures",
    ) == [1]


def test_build_writes_tables_once_and_query_prunes_year_partitions(spark, built):
    warehouse = Warehouse(spark, built)
    assert [
        len(list(Path(table.path).iterdir()))
        for table in (warehouse.fact, warehouse.request_history)
    ] == [1, 1]
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = get_executed_plan(PublishedStar.at(session, built).redistricting_shift())
    assert re.search(
        r"PartitionFilters: [^\]]*created_year#\d+ >= 2022[^\]]*created_year#\d+ <= 2026",
        plan,
    )


def test_published_models_reflect_later_loads_across_sessions(spark, folder):
    Warehouse(spark, folder).publish("town")
    jobs.refresh_from_api(spark, source(spark, API_RECORDS), folder, NEXT_DAY)
    reader_session = spark.newSession()
    files = list_files(folder)
    for name, model_df in Warehouse(spark, folder).models().items():
        assert_same_rows(reader_session.table(f"town.{name}"), model_df)
    assert column(reader_session.table("town.fct_requests"), "status") == [
        "COMPLETED",
        "OPEN",
        "OPEN",
    ]
    trend_df = PublishedStar.in_namespace(reader_session, "town").resolution_trend()
    assert_same_rows(trend_df, [(5, 2026, 2.0, None, None, "Unchanged", 1)])
    assert list_files(folder) == files


def test_rollback_reverts_failed_load_and_quarantines_its_rows(
    spark, folder, monkeypatch
):
    invalid_batch = [API_RECORDS[0], API_RECORDS[1], {"sr_number": None}]
    raw_df = deliveries(
        spark,
        *EXISTING_RECORDS,
        *(row | {"loaded_at": at("2026-12-01")} for row in invalid_batch),
    )
    jobs.build_warehouse(raw_df, MAPS, folder, NEXT_DAY)
    warehouse = Warehouse(spark, folder)
    run_time = NEXT_DAY + timedelta(days=1)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "replace", lambda *args: 1 / 0)
        repairs.roll_back_failed_loads(spark, folder, run_time)

    result = repairs.roll_back_failed_loads(spark, folder, run_time)
    assert result == jobs.RunResult(
        Outcome.WITHDRAWN, 3, True, gate_before="null_keys", gate_after="ok"
    )
    assert_same_rows(warehouse.withdrawn.read(), raw_df.filter("delivery_id > 1"))
    for table in (warehouse.raw, warehouse.fact, warehouse.request_history):
        assert_same_rows(
            table.read().select("sr_number", upper("status")),
            [("A", "OPEN"), ("B", "OPEN")],
        )
    before = snapshot_tables(spark, folder)
    assert (
        repairs.roll_back_failed_loads(spark, folder, run_time).outcome
        == Outcome.SKIPPED
    )
    assert snapshot_tables(spark, folder) == before


def test_restore_raw_is_idempotent_and_null_keys_fail_gate_command(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    warehouse_dir = tmp_path / "warehouse"
    gate_options = cli.build_argument_parser().parse_args(
        ["gate", "--warehouse", str(warehouse_dir)]
    )
    with pytest.raises(FileNotFoundError):
        repairs.restore_raw(spark, landing_dir, warehouse_dir, BUILT_AT)
    landing_dir.mkdir()
    pq.write_table(pa.table({"sr_number": ["A", None]}), landing_dir / "a.parquet")
    runs = [
        repairs.restore_raw(spark, landing_dir, warehouse_dir, run_time)
        for run_time in (BUILT_AT, NEXT_DAY)
    ]
    assert runs == [
        jobs.RunResult(outcome, 2, gate_after="null_keys")
        for outcome in (Outcome.LOADED, Outcome.SKIPPED)
    ]
    assert gate_options.run(spark, gate_options) == cli.EXIT_REFUSED
    pq.write_table(pa.table({"sr_number": ["B"]}), landing_dir / "b.parquet")
    with pytest.raises(ValueError, match="other rows"):
        repairs.restore_raw(spark, landing_dir, warehouse_dir, NEXT_DAY)


def test_bootstrap_creates_warehouse_on_first_successful_load(spark, tmp_path, folder):
    (tmp_path / "keyless.csv").write_text("sr_number,ward\n,2\n")
    inputs = [tmp_path / "keyless.csv"], source(spark, API_RECORDS), MAPS
    runs = jobs.bootstrap_warehouse(
        spark, *inputs, tmp_path / "new", (BUILT_AT, NEXT_DAY)
    )
    assert [run.outcome for run in runs] == [Outcome.REFUSED, Outcome.LOADED]
    assert column(Warehouse(spark, tmp_path / "new").fact.read(), "sr_number") == [
        "A",
        "C",
    ]
    with pytest.raises(ValueError, match="already holds"):
        jobs.bootstrap_warehouse(
            spark, *inputs, folder, (NEXT_DAY, NEXT_DAY + timedelta(days=1))
        )


def test_merge_pending_is_noop_after_removing_superseded_folders(
    spark, folder, tmp_path
):
    fact_table = Warehouse(spark, folder).fact
    fact_table.upsert(fact_table.read())
    fact_table.compact()
    superseded_dirs = fact_table.superseded_folders()

    def ignore_superseded(parent, names):
        return [name for name in names if f"{parent}/{name}" in superseded_dirs]

    pruned_dir = shutil.copytree(folder, tmp_path / "pruned", ignore=ignore_superseded)
    files = list_files(pruned_dir)
    Warehouse(spark, pruned_dir).merge_pending()
    assert len(files) < len(list_files(folder)) and list_files(pruned_dir) == files


def test_run_time_must_be_after_all_previous_loads(spark, folder):
    with pytest.raises(ValueError, match="not after"):
        jobs.refresh_from_api(spark, source(spark, API_RECORDS), folder, BUILT_AT)


def test_new_ward_maps_reassign_only_affected_requests(spark, folder):
    postponed_maps = [
        WardMap("2015_MAP", at("2015-01-01"), at("2023-06-30 23:59:59")),
        WardMap("2023_MAP", at("2023-07-01")),
    ]
    assert jobs.apply_ward_maps(
        spark, postponed_maps, folder, NEXT_DAY
    ) == jobs.RunResult(Outcome.LOADED, 1, True)
    warehouse = Warehouse(spark, folder)
    assert column(warehouse.star().requests(), "map_version") == [
        "2023_MAP",
        "2015_MAP",
    ]
    assert warehouse.star().wards.filter("NOT is_current").count() == 4

    jobs.refresh_from_api(
        spark, source(spark, API_RECORDS), folder, NEXT_DAY + timedelta(days=1)
    )
    star = warehouse.star()
    joined_df = star.fact.join(star.wards.filter("is_current"), "ward_map_key")
    assert (
        joined_df.filter(
            "created_date BETWEEN effective_from AND coalesce(effective_to, created_date)"
        ).count()
        == 3
    )
    assert star.wards.filter("NOT is_current").count() == 4


def test_cli_loads_new_warehouse_from_files(spark, tmp_path, capsys):
    def run_cli(*args):
        options = cli.build_argument_parser().parse_args(
            [*map(str, args), "--warehouse", str(tmp_path / "warehouse")]
        )
        return options.run(spark, options), capsys.readouterr().out

    file_contents = {
        "maps.csv": "map_version,effective_from,effective_to\n2023_MAP,2023-06-01,\n",
        "good.csv": "SR_NUMBER,WARD,CREATED_DATE\nA,7,03/04/2025 05:05:09 PM\n",
        "keyless.csv": "sr_number,ward\nB,1\n,2\n",
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_text(text)

    assert (
        run_cli("set-maps", tmp_path / "maps.csv", "--run-time", "2027-01-01")[0] == 0
    )
    assert (
        run_cli("refresh-files", tmp_path / "keyless.csv", "--run-time", "2027-01-02")[
            0
        ]
        == cli.EXIT_REFUSED
    )
    status, stdout = run_cli(
        "refresh-files",
        tmp_path / "good.csv",
        tmp_path / "keyless.csv",
        "--run-time",
        "2027-01-03",
    )
    assert status == cli.EXIT_CHECKS_FAILED
    assert json.loads(stdout)["refused_files"] == {
        str(tmp_path / "keyless.csv"): "null_keys"
    }
    assert (
        run_cli("report", "redistricting_shift", "--output", tmp_path / "shift")[0] == 0
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "shift")), [(7, 0, 1, 1, 1)])
    assert not Warehouse(spark, tmp_path / "warehouse").cursors.exists()


def test_warehouse_reports_match_reference_sql(spark, awkward_dir, tmp_path):
    jobs.build_warehouse(
        read_raw(spark, awkward_dir), read_maps(spark, awkward_dir), tmp_path, BUILT_AT
    )
    for name in cli.REPORTS.keys() & cli.discover_queries().keys():
        sql = expected_sql("warehouse_serve" if name == "resolution_trend" else name)
        assert_matches_sql(
            cli.REPORTS[name](Warehouse(spark, tmp_path)), sql, awkward_dir
        )
    Warehouse(spark, tmp_path).publish("awkward")
    assert_matches_sql(
        spark.newSession().table("awkward.stg_requests"),
        expected_sql("stg_requests"),
        awkward_dir,
    )
