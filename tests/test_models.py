"""Tests for the warehouse models against hand-computed expected results."""

import pytest
from pyspark.errors import PySparkException

from tests.support.compare import assert_same_rows
from tests.support.rows import at, column, deliveries, create_df
from wardworks.inputs import read_raw
from wardworks.models import lifecycle, wards
from wardworks.models.dimensions import LOCATION, SERVICE_TYPE
from wardworks.models.fact import update_by_high_water_mark
from wardworks.models.monthly_summary import MonthlySummary
from wardworks.models.staging import current_requests, stage
from wardworks.models.star import build_star
from wardworks.models.wards import WardMap
from wardworks.schemas import WARD_MAP_EDIT_SCHEMA
from wardworks.storage.tables import KeyedTable

MAPS = [
    WardMap("OLD", at("2015-05-18"), at("2023-05-14 23:59:59")),
    WardMap("NEW", at("2023-05-15")),
]


def test_strict_staging_raises_on_invalid_value_in_unselected_column(spark):
    assert (
        stage(deliveries(spark, {"ward": "12.5", "closed_date": " "}), strict=True)
        .first()
        .ward_id
        == 13
    )
    assert stage(deliveries(spark, {"ward": "abc"})).first().ward_id is None
    with pytest.raises(PySparkException, match="Unparsable ward in request R0"):
        stage(deliveries(spark, {"ward": "abc"}), strict=True).select(
            "status"
        ).collect()


def test_late_arriving_stale_record_does_not_overwrite_newer_record(spark):
    raw_df = deliveries(
        spark,
        {
            "sr_number": "A",
            "status": "first",
            "last_modified_date": "2024-05-02",
            "ward": "1",
        },
        {
            "sr_number": " A",
            "status": "amended",
            "created_date": "2024-05-02T00:00:00.000",
        },
        {
            "sr_number": "A",
            "status": "late",
            "last_modified_date": "2024-05-01",
            "loaded_at": at("2025-01-01"),
        },
        {"sr_number": "A", "status": "undated", "loaded_at": at("2025-01-01")},
        {"sr_number": " ", "status": "keyless"},
    )
    assert_same_rows(
        current_requests(raw_df).select("sr_number", "status", "ward_id"),
        [("A", "AMENDED", None)],
    )


def test_new_dimension_members_get_next_surrogate_keys_only_once(spark):
    first_batch_df = deliveries(
        spark,
        *({"community_area": area, "zip_code": "1"} for area in ("2", None, "1")),
        {},
    )
    existing_df = LOCATION.new_members(first_batch_df)
    assert column(existing_df, "community_area_id", LOCATION.key) == [1, 2, None]

    second_batch_df = deliveries(
        spark, *({"community_area": area, "zip_code": "1"} for area in ("-1", None))
    )
    new_members_df = LOCATION.new_members(second_batch_df, existing_df)
    assert_same_rows(
        new_members_df.select(LOCATION.key, "community_area_id"), [(4, -1)]
    )
    assert LOCATION.new_members(
        second_batch_df, existing_df.union(new_members_df)
    ).isEmpty()


def test_facts_use_lowest_matching_key_and_effective_ward_map(spark):
    raw_df = deliveries(
        spark,
        {
            "created_date": "2015-05-17",
            "ward": "7",
            "community_area": "1",
            "precinct": "2",
        },
        {
            "created_date": "2023-05-14 23:59:59",
            "ward": "7",
            "community_area": "1",
            "precinct": "1",
        },
        {"created_date": "2023-05-14 23:59:59.5", "ward": "7", "zip_code": "9"},
        {"created_date": "2023-05-15", "ward": "7"},
        {"created_date": "2023-05-15"},
    )
    fact_df = build_star(raw_df, MAPS).fact.select(
        "sr_number", "ward_map_key", LOCATION.key
    )
    assert_same_rows(
        fact_df,
        [
            ("R0", None, 1),
            ("R1", "7_OLD", 1),
            ("R2", None, 3),
            ("R3", "7_NEW", None),
            ("R4", None, None),
        ],
    )


def test_high_water_mark_update_skips_older_changes_and_is_idempotent(spark, tmp_path):
    existing_record = {"last_modified_date": "2024-05-02", "sr_type": "Tree"}
    update_by_high_water_mark(deliveries(spark, existing_record), MAPS, tmp_path, run=1)
    new_records = [
        {"created_date": day, "sr_type": "Alley"}
        for day in ("2024-05-01", "2024-05-02", "2024-05-03", None)
    ]
    raw_df = deliveries(spark, existing_record, *new_records)
    second_run_df, third_run_df = (
        update_by_high_water_mark(raw_df, MAPS, tmp_path, run) for run in (2, 3)
    )
    assert_same_rows(
        second_run_df.select("sr_number", SERVICE_TYPE.key),
        [("R0", 1), ("R2", 2), ("R3", 2)],
    )
    assert_same_rows(
        third_run_df.drop("written_by_run"), second_run_df.drop("written_by_run")
    )


def test_as_reported_attributes_match_dimension_joins(spark, awkward_dir):
    raw_df = read_raw(spark, awkward_dir)
    columns = ["sr_number", "sr_type", "community_area_id"]
    reported_df = LOCATION.as_reported(
        SERVICE_TYPE.as_reported(current_requests(raw_df), raw_df), raw_df
    )
    assert_same_rows(
        reported_df.select(*columns),
        build_star(raw_df, MAPS).requests().select(*columns),
    )


def test_ward_map_gets_new_version_only_when_effective_from_increases(spark):
    snapshots = [
        [WardMap("A", at("2020-02-01"))],
        [WardMap("A", at("2020-02-01"), at("2021-01-01"))],
        [WardMap("A", at("2020-01-01"))],
        [],
        [WardMap("A", at("2020-03-01"))],
    ]
    edits = [
        (at(f"2024-01-0{day}"), *ward_map)
        for day, maps in enumerate(snapshots, 1)
        for ward_map in maps
    ] * 3000
    edits_df = create_df(spark, edits, WARD_MAP_EDIT_SCHEMA)
    dim_df = wards.ward_dimension(
        wards.ward_history_changes(
            None, create_df(spark, [(7,)], "ward_id int"), edits_df
        )
    )
    assert_same_rows(
        dim_df.select("valid_from", "valid_to", "effective_to", "is_current"),
        [
            (at("2020-02-01"), at("2020-03-01"), None, False),
            (at("2020-03-01"), wards.END_OF_TIME, None, True),
        ],
    )


def test_scd2_versions_only_tracked_column_changes_and_is_idempotent(spark, tmp_path):
    history = KeyedTable(spark, tmp_path, lifecycle.HISTORY_KEY)
    first_ts = at("2027-01-01")
    second_ts = at("2027-01-02")
    history.upsert(
        lifecycle.lifecycle_changes(
            None, stage(deliveries(spark, {}, {}, {})), first_ts
        )
    )
    updates_df = stage(deliveries(spark, {"closed_date": "2026-12-31"}, {"ward": "9"}))
    for run_time in (second_ts, second_ts, at("2027-01-03")):
        history.upsert(
            lifecycle.lifecycle_changes(history.read(), updates_df, run_time)
        )
    assert_same_rows(
        history.read().select("sr_number", "valid_from", "valid_to"),
        [
            ("R0", first_ts, second_ts),
            ("R0", second_ts, None),
            ("R1", first_ts, None),
            ("R2", first_ts, None),
        ],
    )
    assert history.read().select("scd_id").distinct().count() == 4


def test_monthly_summary_counts_reassigned_request_once_after_failure_and_replay(
    spark, tmp_path, monkeypatch
):
    request = {
        "created_date": "2024-01-05",
        "owner_department": "Roads",
        "status": "Open",
    }
    update = {
        "owner_department": "Parks",
        "status": "Completed",
        "closed_date": "2024-01-06",
        "last_modified_date": "2024-01-06",
    }
    summary = MonthlySummary(spark, tmp_path)
    summary.apply(deliveries(spark, request), "first")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "upsert", lambda *_: 1 / 0)
        summary.apply(deliveries(spark, request | update), "second")
    for label in ("second", "again"):
        summary.apply(deliveries(spark, request | update), label)
    assert_same_rows(
        summary.read(), [(at("2024-01-01").date(), "PARKS", 1, 0, 1, 0, 0, 24)]
    )
