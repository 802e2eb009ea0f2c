"""Boundary-case tests for queries, using synthetic deliveries and hand-calculated results."""

from collections.abc import Callable
from datetime import date, timedelta
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_same_rows
from tests.support.rows import at, deliveries, create_df
from wardworks.analyses import queries as analyses
from wardworks.models import queries as models
from wardworks.quality import queries as quality
from wardworks.schemas import WARD_MAP_EDIT_SCHEMA, WARD_MAP_SCHEMA

CHANGE = at("2023-05-15")
REPORT_DAY = at("2024-01-01")
MAPS = [
    ("2015_MAP", at("2015-05-18"), at("2023-05-14 23:59:59")),
    ("2023_MAP", CHANGE, None),
]
TIME_BETWEEN_MAPS = "2023-05-14 23:59:59.5"


class Example(NamedTuple):
    query: Callable
    rows: list[dict]
    columns: str
    expected: list[tuple]
    where: str = "true"


def made(created_at, **overrides):
    return {"created_date": created_at and str(created_at), "sr_type": "T", **overrides}


def days_before(days, reference_time=REPORT_DAY):
    return reference_time - timedelta(days=days)


def make_completed_request(hours_to_close, **overrides):
    created_at = at("2022-01-01")
    return made(
        created_at,
        closed_date=str(created_at + timedelta(hours=hours_to_close)),
        status="Completed",
        **overrides,
    )


def make_request_version(sr_number, loaded_at, status, changed=None, **overrides):
    timestamps = {
        "loaded_at": at(loaded_at),
        "last_modified_date": changed or loaded_at,
    }
    return {"sr_number": sr_number, "status": status, **timestamps, **overrides}


def make_requests_in_cell(x, y, num_requests):
    point = {"x_coordinate": str(1320 * x), "y_coordinate": str(1320 * y)}
    return [made("2023-01-01", sr_type="Pothole", **point)] * num_requests


HISTORIES = [
    make_request_version("A", "2025-07-01", "Open"),
    make_request_version("A", "2025-07-10", "Open"),
    make_request_version("A", "2025-07-15", "Completed", closed_date="2025-07-14"),
    make_request_version("A", "2025-07-20", "Open"),
    make_request_version("B", "2025-07-16", "Completed"),
    make_request_version("B", "2025-07-20", "Open", changed="2025-01-01"),
]
COMPLAINTS = [
    made("2023-01-01 00:00:00", street_address="X", ward="1"),
    made("2023-01-04 23:59:59", street_address="X", ward="1", duplicate="Y"),
    made("2023-01-07 00:00:00", street_address="X", ward="2"),
    made(
        "2023-01-11 00:00:00",
        street_address="X",
        ward="2",
        duplicate="Y",
        parent_sr_number="R4",
    ),
    made("2023-01-11 00:00:00", street_address="x", ward="2", parent_sr_number="gone"),
    made(None, parent_sr_number="gone"),
]
WARDS_BY_YEAR = {
    "X": {2020: "9", 2021: "1", 2024: "2", 2025: "9"},
    "Y": {2021: "1", 2024: "1"},
    "Z": {2021: "1"},
}
MAP_CUTOVER_REQUESTS = [
    made(time, ward="1")
    for time in ("2023-05-14 23:59:59", TIME_BETWEEN_MAPS, CHANGE, "2015-05-17")
]

EXAMPLES = [
    Example(
        analyses.backlog_aging,
        [
            made(days_before(age), status="Open")
            for age in (-1, 0, 7, 8, 30, 31, 365, 366, 366)
        ],
        "open_requests age_0_7 age_8_30 age_31_365 age_over_365 oldest_sr_number oldest_age_days",
        [(8, 2, 2, 2, 2, "R7", 366)],
    ),
    Example(
        analyses.closure_survival,
        [
            make_completed_request(24),
            make_completed_request(7 * 24),
            make_completed_request(8 * 24),
            made(days_before(7)),
            made(days_before(400)),
            make_completed_request(-24),
        ],
        "horizon_days closed_by_then at_risk still_open",
        [
            (1, 1, 4, 4 / 5),
            (7, 2, 2, 4 / 5 * 3 / 4),
            *((days, 3, 1, 3 / 5 * 1 / 2) for days in (30, 90, 365)),
        ],
    ),
    Example(
        analyses.daily_volume_spikes,
        [made(days_before(29))] * 4
        + [made(days_before(28))] * 2
        + [made(REPORT_DAY, ward="3")] * 5,
        "date_day requests prior_requests surge_ratio wards",
        [(REPORT_DAY.date(), 5, 2, 70.0, 1)],
    ),
    Example(
        analyses.redistricting_daily_rates,
        [
            made(days_before(days, CHANGE), ward="1")
            for days in (365.001, 365, 0, -364.999, -365)
        ]
        + [made(TIME_BETWEEN_MAPS, ward="2")],
        "ward_id before_requests after_requests relative_growth",
        [(1, 1, 2, 2.0), (2, 1, 0, 0.0)],
    ),
    Example(
        analyses.ward_reassignment_flows,
        [
            made(f"{year}-01-01", ward=ward, street_address=address)
            for address, wards in WARDS_BY_YEAR.items()
            for year, ward in wards.items()
        ],
        "old_ward_id new_ward_id addresses requests share_of_old_ward",
        [(1, 2, 1, 4, 0.5), (1, 1, 1, 2, 0.5)],
    ),
    Example(
        analyses.slowest_areas,
        [
            make_completed_request(hours, community_area=area)
            for area, hours in zip(
                "111122233", (1, 2, 4, 9, 3, 3, 3, 50, 60), strict=True
            )
        ],
        "area_rank community_area_id requests median_hours town_median_hours",
        [(1, 1, 4, 3.0, 3.0), (2, 2, 3, 3.0, 3.0)],
    ),
    Example(
        analyses.open_backlog_daily,
        [
            made("2017-01-01", closed_date="2018-01-02"),
            made("2018-01-02", closed_date="2018-01-01"),
            made("2018-01-03"),
        ],
        "date_day opened closed backlog",
        [
            (date(2018, 1, 1), 0, 0, 1),
            (date(2018, 1, 2), 1, 2, 0),
            (date(2018, 1, 3), 1, 0, 1),
            (REPORT_DAY.date(), 0, 0, 1),
        ],
        "date_day NOT BETWEEN '2018-01-04' AND '2023-12-31'",
    ),
    Example(
        analyses.calendar_activity,
        [
            made("2032-12-26", closed_date="2032-12-27"),
            made("2032-12-28"),
            made("2017-12-31"),
        ],
        "date_key day_name day_of_week is_weekend created_requests closed_requests",
        [(20321226, "Sunday", 0, True, 1, 0), (20321227, "Monday", 1, False, 0, 1)],
        "created_requests + closed_requests > 0",
    ),
    Example(
        analyses.volume_rollup,
        [
            made("2022-01-01", street_address="X"),
            made("2023-01-01", street_address="X"),
            made(None, street_address=""),
        ],
        "detail_level created_year requests addresses",
        [(0, None, 3, 1), (1, 2022, 1, 1), (1, 2023, 1, 1), (1, None, 1, 0)],
        "detail_level < 2",
    ),
    Example(
        analyses.demand_by_weekday_hour,
        [
            made("2023-12-31 23:59:59", created_day_of_week=day)
            for day in ("1", "0", None)
        ]
        + [made(REPORT_DAY)],
        "day_of_week hour_of_day is_weekend share_of_origin mismatched_requests",
        [(0, 23, True, 0.75, 1), (1, 0, False, 0.25, 0)],
    ),
    Example(
        analyses.origin_mix_yearly,
        [
            made(f"{year}-06-01", community_area="1", origin=origin)
            for year, origin in [
                (2020, "Web"),
                (2020, "Phone"),
                (2021, "web "),
                (2022, "Phone"),
            ]
        ],
        "origin created_year origin_share previous_share",
        [
            ("WEB", 2020, 0.5, None),
            ("PHONE", 2020, 0.5, None),
            ("WEB", 2021, 1.0, 0.5),
            ("PHONE", 2022, 1.0, None),
        ],
    ),
    Example(
        analyses.requests_as_of,
        HISTORIES,
        "sr_number valid_from status_then status_now later_versions",
        [("A", at("2025-07-15"), "COMPLETED", "OPEN", 1)],
    ),
    Example(
        analyses.status_transitions,
        HISTORIES,
        "from_status to_status transitions max_wait_days",
        [("OPEN", "COMPLETED", 1, 14), ("COMPLETED", "OPEN", 1, 5)],
    ),
    Example(
        analyses.reopened_requests,
        HISTORIES,
        "sr_number reopenings first_closed_date first_reopened_at",
        [("A", 1, at("2025-07-14"), at("2025-07-20"))],
    ),
    Example(
        quality.batch_merge_audit,
        [
            *HISTORIES,
            HISTORIES[3],
            make_request_version(None, "2025-07-20", "Open"),
            make_request_version("C", "2025-07-20", "Open"),
        ],
        "deliveries keyless inserted newer same_time older extra_in_batch",
        [(5, 1, 1, 1, 0, 1, 1)],
        "loaded_at = '2025-07-20'",
    ),
    Example(
        analyses.duplicate_flag_agreement,
        COMPLAINTS,
        "both_flagged source_only rule_only neither rule_precision",
        [(1, 1, 1, 2, 0.5)],
    ),
    Example(
        analyses.top_repeat_addresses,
        COMPLAINTS,
        "ward_id address_rank street_address requests repeat_requests",
        [(1, 1, "X", 2, 1), (2, 1, "X", 2, 1)],
    ),
    Example(
        analyses.incident_components,
        COMPLAINTS,
        "sr_number incident_id incident_requests",
        [
            ("R0", "R0", 3),
            ("R1", "R0", 3),
            ("R2", "R0", 3),
            ("R3", "R3", 2),
            ("R4", "R3", 2),
            ("R5", "R5", 1),
        ],
    ),
    Example(
        analyses.hotspot_clusters,
        make_requests_in_cell(1, 2, 4)
        + make_requests_in_cell(2, 1, 4)
        + make_requests_in_cell(4, 1, 4)
        + [row for y in range(1, 7) for row in make_requests_in_cell(3, y, 1)],
        "anchor_x anchor_y cells requests centre_x",
        [(1, 2, 2, 8, 1980.0), (4, 1, 1, 4, 5280.0)],
    ),
    Example(
        models.join_point_in_time,
        MAP_CUTOVER_REQUESTS,
        "sr_number ward_map_key matches",
        [
            ("R0", "1_2015_MAP", 1),
            ("R1", None, 0),
            ("R2", "1_2023_MAP", 1),
            ("R3", None, 0),
        ],
    ),
    Example(
        models.star_export,
        MAP_CUTOVER_REQUESTS,
        "sr_number ward_id map_version created_day_name",
        [
            ("R0", 1, "2015_MAP", "Sunday"),
            ("R1", None, None, "Sunday"),
            ("R2", 1, "2023_MAP", "Monday"),
        ],
        "created_year IS NOT NULL",
    ),
    Example(
        quality.ward_map_coverage,
        [*MAP_CUTOVER_REQUESTS, made(CHANGE), made(None)],
        "created_year coverage requests",
        [
            (2023, "mapped", 2),
            (2023, "gap", 1),
            (2015, "before_first_map", 1),
            (2023, "no_ward", 1),
            (None, "no_date", 1),
        ],
    ),
]


@pytest.mark.parametrize(
    "example", EXAMPLES, ids=lambda example: example.query.__name__
)
def test_query_returns_expected_rows(spark, tmp_path, example):
    tables = {
        "raw_requests": deliveries(spark, *example.rows),
        "ward_map_versions": create_df(spark, MAPS, WARD_MAP_SCHEMA),
        "ward_map_edits": create_df(spark, [], WARD_MAP_EDIT_SCHEMA),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
    result = example.query(spark, str(tmp_path))
    assert_same_rows(
        result.filter(example.where).select(example.columns.split()), example.expected
    )
