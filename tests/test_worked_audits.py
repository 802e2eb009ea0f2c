"""Tests for profiling, audit and reconciliation queries, using synthetic rows and hand-calculated results."""

import json

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_same_rows, get_executed_plan
from tests.support.rows import at, deliveries, create_df
from wardworks.quality import audits, queries
from wardworks.schemas import API_RECORD_SCHEMA, CURSOR_SCHEMA, EXPORT_LINE_SCHEMA

DATASET = "service_requests"
JANUARY = at("2024-01-01")
FEBRUARY = at("2024-02-01")
CURSOR = "2024-03-01T00:00:00.000"


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given deliveries, JSON bodies and lines per export file."""

    def run_query(query, raw_rows=(), bodies=(), exports=None):
        export_rows = [
            (name, *line)
            for name, lines in (exports or {}).items()
            for line in enumerate(lines, 1)
        ]
        tables = {
            "raw_requests": deliveries(spark, *raw_rows),
            "api_records": create_df(
                spark,
                [(n, DATASET, body) for n, body in enumerate(bodies)],
                API_RECORD_SCHEMA,
            ),
            "export_lines": create_df(spark, export_rows, EXPORT_LINE_SCHEMA),
            "watermark_control": create_df(
                spark, [(DATASET, CURSOR, None)], CURSOR_SCHEMA
            ),
        }
        for name, df in tables.items():
            pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
        return query(spark, str(tmp_path))

    return run_query


def test_column_profile_distinguishes_null_blank_and_padded_values(run):
    statuses = [
        None,
        "",
        " \u00a0",
        "\t",
        " Open",
        "Open ",
        "open",
        "open",
        "Open",
        "Open",
        "😀" * 6,
    ]
    profile = run(queries.column_profile, [{"status": status} for status in statuses])
    assert profile.count() == 39
    assert_same_rows(
        profile.filter("column_name IN ('status', 'city')"),
        [("status", 1, 2, 2, 8, 6, "Open", 2), ("city", 11, 0, 0, 0, None, None, 0)],
    )


def test_schema_drift_uses_last_duplicate_key_and_counts_only_valid_json_objects(run):
    valid_bodies = [
        '{"ward": "12", "Ward": true}',
        '{"ward": 12}',
        '{"ward": [1], "ward": null}',
        '{"new": {"zip": 1}}',
        "{}",
    ]
    drift = run(
        queries.api_schema_drift, bodies=[*valid_bodies, None, "[]", '{"ward": "1']
    )
    assert drift.count() == 41
    assert_same_rows(
        drift.filter("present_records > 0 OR field_name = 'city'").drop("dataset_name"),
        [
            ("ward", True, 5, 3, 2, "null,number,string"),
            ("Ward", False, 5, 1, 1, "boolean"),
            ("new", False, 5, 1, 1, "object"),
            ("city", True, 5, 0, 0, ""),
        ],
    )


def test_uniqueness_check_distinguishes_redeliveries_from_changes_by_raw_values(run):
    raw_rows = [
        {"sr_number": "A"},
        {"sr_number": "A", "loaded_at": FEBRUARY},
        {"sr_number": "a"},
        {"sr_number": "B"},
        {"sr_number": "B", "city": ""},
        {"sr_number": " B"},
        {"sr_number": None},
        {"sr_number": None},
    ]
    expected = [("A", 2, 2, 1, JANUARY, FEBRUARY), ("B", 3, 1, 3, JANUARY, JANUARY)]
    assert_same_rows(run(queries.check_unique, raw_rows), expected)


def test_cast_failures_report_each_unparsable_raw_value(run):
    raw_rows = [
        {
            "ward": "12.5",
            "duplicate": "Y",
            "closed_date": " ",
            "created_date": "2024-02-29",
        },
        {"created_date": " 2023-02-30", "latitude": "41,83"},
        {
            "sr_number": None,
            "longitude": "NaN",
            "ward": "2147483648",
            "community_area": "2147483647",
        },
    ]
    assert_same_rows(
        run(queries.cast_failures, raw_rows),
        [
            (1, "created_date", "timestamp", " 2023-02-30", "R1"),
            (1, "latitude", "double", "41,83", "R1"),
            (2, "longitude", "double", "NaN", None),
            (2, "ward", "int", "2147483648", None),
        ],
    )


def test_freshness_lag_uses_first_load_of_each_change(run):
    raw_rows = [
        {"sr_number": "A", "created_date": "2023-12-31 23:59:00"},
        {"sr_number": "B", "created_date": "2023-12-31 13:00:00"},
        {
            "sr_number": "A",
            "created_date": "2023-12-31 23:59:00",
            "loaded_at": FEBRUARY,
        },
        {"sr_number": "B", "last_modified_date": "2024-01-31", "loaded_at": FEBRUARY},
        {"sr_number": None, "created_date": "2020-01-01"},
    ]
    assert_same_rows(
        run(queries.load_freshness, raw_rows),
        [(JANUARY, 2, 6.0, 10.0, 11), (FEBRUARY, 1, 24.0, 24.0, 24)],
    )


def test_new_dimension_member_shifts_subsequent_surrogate_keys(run):
    raw_rows = [
        {"sr_type": "Alley"},
        {"sr_type": "Graffiti", "loaded_at": at("2026-01-01")},
        {
            "sr_type": "Pothole",
            "sr_number": "retyped",
            "last_modified_date": "2023-01-01",
        },
        {"sr_type": "Tree", "sr_number": "retyped", "last_modified_date": "2023-01-02"},
        {"sr_type": "Tree", "loaded_at": at("2025-12-31 23:59:59")},
    ]
    expected = [("dim_service_type", 2, 3, 0), ("dim_service_type", 3, 4, 2)]
    assert_same_rows(run(queries.surrogate_key_drift, raw_rows), expected)


def test_missed_changes_include_only_unloaded_or_strictly_newer_records_behind_cursor(
    run,
):
    def make_record(
        sr_number, status, modified_at, created_date="2023-01-01T00:00:00.000"
    ):
        return {
            "sr_number": sr_number,
            "status": status,
            "last_modified_date": modified_at,
            "created_date": created_date,
        }

    stored_rows = [
        make_record(sr_number, "Open", "2024-01-01")
        for sr_number in ("newer", "equal", "older")
    ]
    api_records = [
        make_record("newer", "Canceled", "2024-02-01"),
        make_record("newer", "Completed", "2024-02-01"),
        make_record("equal", "Completed", "2024-01-01"),
        make_record("older", "Completed", "2023-12-31"),
        make_record("at the cursor", "Open", None, CURSOR),
        make_record("after the cursor", "Open", None, "2024-03-01T00:00:01.000"),
        make_record("undated", "Open", None, None),
    ]
    assert_same_rows(
        run(queries.cursor_missed_changes, stored_rows, map(json.dumps, api_records)),
        [
            ("newer", "outdated", 1, "COMPLETED", FEBRUARY, "OPEN", JANUARY),
            ("at the cursor", "never_loaded", 4, "OPEN", at(CURSOR), None, None),
            ("undated", "never_loaded", 6, "OPEN", None, None, None),
        ],
    )


def test_export_reconciliation_compares_normalized_values(run):
    stored_rows = [
        {"sr_number": "A", "status": "Open", "created_date": "2023-03-04 17:05:09"},
        {"sr_number": "B", "status": "Open", "ward": "7"},
        {"sr_number": "C", "status": "Open"},
    ]
    exports = {
        "a.csv": [
            "sr_number,status,created_date",
            "A, Open ,03/04/2023 05:05:09 PM",
            "D,Open,",
            "B,Open,",
        ],
        "b.csv": ["STATUS,SR_NUMBER", "Canceled,B", "Completed,B"],
    }
    assert_same_rows(
        run(queries.export_reconciliation, stored_rows, exports=exports),
        [
            ("A", "same", None, "OPEN", "OPEN"),
            ("B", "differs", "status,ward_id", "COMPLETED", "OPEN"),
            ("C", "only_stored", None, None, "OPEN"),
            ("D", "only_export", None, "OPEN", None),
        ],
    )


def test_duplicate_requests_are_counted_without_expand_operator(spark):
    first_loaded_at = at("2024-01-01")
    last_loaded_at = at("2024-02-01")
    duplicate_rows = [
        {"sr_number": "A"},
        {"sr_number": "A"},
        {"sr_number": " A", "loaded_at": last_loaded_at},
    ]
    result = audits.duplicate_requests(
        deliveries(spark, *duplicate_rows, {}, {"sr_number": None}, {"sr_number": None})
    )
    assert_same_rows(result, [("A", 3, 2, 2, first_loaded_at, last_loaded_at)])
    assert "Expand" not in get_executed_plan(result)
