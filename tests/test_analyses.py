"""Test analyses against hand-computed cases, and approximate analyses against exact results."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.support.compare import assert_same_rows
from tests.support.rows import at, column, deliveries, create_df
from wardworks.analyses import addresses, queries, repeats, resolution
from wardworks.analyses.nearby import find_nearby_repeats
from wardworks.analyses.places import POINT, has_coordinates
from wardworks.inputs import read_raw, read_requests
from wardworks.models.staging import stage

DATA_DIR_FIXTURES = ["sample_dir", "awkward_dir", "empty_dir"]


def test_trend_compares_unrounded_medians_of_consecutive_years(spark):
    intervals = [
        ("2018-01-01", "2018-05-26 02:00:00"),
        ("2019-01-01", "2019-02-20 10:00:00"),
        ("2021-01-01", "2021-01-02"),
    ]
    pothole = {
        "sr_type": "Alley Pothole",
        "status": "Completed",
        "community_area": "25",
    }
    raw_df = deliveries(
        spark,
        *(
            pothole | {"created_date": start, "closed_date": end}
            for start, end in intervals
        ),
    )
    assert [
        tuple(row) for row in resolution.resolution_trend(stage(raw_df)).collect()
    ] == [
        (25, 2018, 145.08, None, None, "Unchanged", 1),
        (25, 2019, 50.42, 145.08, -94.67, "Improved", 2),
        (25, 2021, 1.0, None, None, "Unchanged", 3),
    ]


def test_repeats_are_sessionized_by_calendar_day_gap(spark):
    timestamps = [
        "2024-01-01 00:01:00",
        "2024-01-04 23:59:00",
        "2024-01-07 12:00:00",
        "2024-01-11",
    ]
    requests_df = stage(
        deliveries(
            spark,
            *(
                {"sr_type": "T", "street_address": "", "created_date": ts}
                for ts in timestamps
            ),
        )
    )
    assert column(repeats.flag_repeats(requests_df), "is_repeat") == [
        False,
        True,
        True,
        False,
    ]
    assert column(repeats.repeat_episodes(requests_df), "requests", "started_at") == [
        3,
        1,
    ]
    assert_same_rows(
        repeats.repeat_complaints(requests_df, min_requests=4), [("T", 4, 2, 0.5, 1)]
    )
    assert repeats.repeat_complaints(requests_df, min_requests=5).isEmpty()


def test_merges_spelling_variants_but_not_similar_distinct_addresses(spark):
    # All of these addresses and their misspellings are synthetic.
    near, far = 1000.0, 9000.0
    cases = [
        ("12 N Quillby Ave", near, "12 N QUILLBY AVE", "unchanged"),
        ("14 N Quillby Ave", near, "14 N QUILLBY AVE", "unchanged"),
        ("12  north QUILLBY Avenue", None, "12 N QUILLBY AVE", "standardized"),
        (
            "12 N. Quillby Ave., " + "rear gate, " * 2000,
            near,
            "12 N QUILLBY AVE",
            "standardized",
        ),
        *[("12 N Qullby Ave", near, "12 N QUILLBY AVE", "corrected")] * 5,
        ("12 N Quilbly Avenue (shed)", near, "12 N QUILLBY AVE", "corrected"),
        ("12 N Quellby Ave", far, "12 N QUELLBY AVE", "unchanged"),
        ("12 S Quillby Ave", near, "12 S QUILLBY AVE", "unchanged"),
        ("12 N Quillby St", near, "12 N QUILLBY ST", "unchanged"),
        ("12 W 103rd St", near, "12 W 103RD ST", "unchanged"),
        ("12 W 113rd St", near, "12 W 113RD ST", "unchanged"),
        ("Town hall", None, "TOWN HALL", "unchanged"),
        ("...", None, "...", "unchanged"),
    ]
    rows = [(address, x, x) for address, x, *_ in cases] + [
        ("", near, near),
        (None, near, near),
    ]
    resolved_df = addresses.resolve_addresses(
        create_df(
            spark,
            rows,
            "street_address string, x_coordinate double, y_coordinate double",
        )
    )
    assert_same_rows(
        resolved_df,
        [
            (address, *result, count)
            for (address, _, *result), count in Counter(cases).items()
        ],
    )


def test_long_street_names_are_abbreviated_and_corrected(spark):
    name = f"Avenue Of The Old Mill By The {'Llan' * 12}"
    spellings = [f"1 North {name} Street"] * 2 + [
        f"1 N {name.replace('Mill', 'Mil')} St"
    ]
    schema = "street_address string, x_coordinate double, y_coordinate double"
    df = create_df(spark, [(text, 1.0, 1.0) for text in spellings], schema)
    assert (
        column(addresses.resolve_addresses(df), "resolved_address", "requests")
        == [f"1 N {name.upper()} ST"] * 2
    )


def test_corrects_typos_injected_into_sample_data(spark, sample_dir):
    requests_df = (
        read_requests(spark, sample_dir, "street_address", *POINT)
        .filter(has_coordinates())
        .select("street_address", *POINT)
    )
    rows = [tuple(row) for row in requests_df.collect()]
    clean_rows = {
        row[0]: row
        for row in rows
        if row[0] and len(row[0].split()) == 4 and len(row[0].split()[2]) > 5
    }
    address_counts = Counter(address.split()[2] for address in clean_rows)
    # Inject synthetic typos: for one address on each frequent street, drop the street name's second-to-last letter.
    targets = {
        address.split()[2]: address
        for address in clean_rows
        if address_counts[address.split()[2]] > 2
    }
    typos = {
        address.replace(name, name[:-2] + name[-1]): address
        for name, address in targets.items()
    }
    typo_rows = [(typo, *clean_rows[address][1:]) for typo, address in typos.items()]
    crosswalk_df = addresses.resolve_addresses(
        create_df(spark, rows + typo_rows, requests_df.schema)
    )
    resolved = dict(crosswalk_df.select("street_address", "resolved_address").collect())

    assert len(typos) > 100
    assert all(resolved[typo] == resolved[address] for typo, address in typos.items())
    points_by_address = defaultdict(set)
    for address, *point in clean_rows.values():
        points_by_address[resolved[address]].add(tuple(point))
    assert sum(len(points) > 1 for points in points_by_address.values()) < 0.001 * len(
        points_by_address
    )


def test_hidden_repeats_match_reference_counts_from_crosswalk(spark, sample_dir):
    resolved = {
        row.street_address: row.resolved_address
        for row in queries.address_resolution(spark, sample_dir).collect()
    }
    requests_df = read_requests(spark, sample_dir, *repeats.COMPLAINT_KEYS).dropna(
        subset=[*repeats.COMPLAINT_KEYS, "created_date"]
    )
    sorted_rows = requests_df.orderBy("created_date").collect()

    def count_repeats(address_key):
        last_day, counts = {}, Counter()
        for row in sorted_rows:
            complaint_key = (row.sr_type, address_key(row.street_address))
            day = row.created_date.toordinal()
            counts[row.sr_type] += day - last_day.get(complaint_key, 0) <= 3
            last_day[complaint_key] = day
        return counts

    exact = count_repeats(str)
    merged = count_repeats(resolved.get)
    assert merged.total() > exact.total()
    assert_same_rows(
        queries.hidden_repeats(spark, sample_dir).drop("requests"),
        [
            (name, exact[name], merged[name], merged[name] - exact[name])
            for name in exact
        ],
    )


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_approx_quantile_rank_error_is_within_half_a_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    durations = defaultdict(list)
    completed_df = resolution.get_completed_requests(
        read_requests(spark, data_dir, "status", "community_area_id")
    )
    for area, hours in (
        completed_df.select("community_area_id", "hours")
        .dropna()
        .orderBy("hours")
        .collect()
    ):
        durations[area].append(hours)
        durations[None].append(hours)
    rows = queries.approx_resolution_quantiles(spark, data_dir).collect()
    assert {row.community_area_id: row.requests for row in rows} == {
        area: len(hours) for area, hours in durations.items()
    }
    for row in rows:
        hours, n = durations[row.community_area_id], row.requests
        for name, p in resolution.PERCENTILES.items():
            assert (
                hours[max(math.floor((p - 0.005) * n) - 1, 0)]
                <= row[name]
                <= hours[min(math.ceil((p + 0.005) * n), n - 1)]
            )


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_approx_distinct_address_counts_are_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    addresses_by_group = defaultdict(list)
    for row in read_requests(spark, data_dir, *repeats.COMPLAINT_KEYS).collect():
        if row.sr_type is not None and row.created_date and row.street_address:
            for year in (row.created_date.year, None):
                addresses_by_group[row.sr_type, year].append(row.street_address)
    rows = queries.approx_distinct_addresses(spark, data_dir).collect()
    assert {row[:2]: row.requests for row in rows} == {
        group: len(values) for group, values in addresses_by_group.items()
    }
    assert all(
        row.approx_addresses
        == pytest.approx(len(set(addresses_by_group[row[:2]])), rel=0.05)
        for row in rows
    )


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_heavy_hitters_include_frequent_pairs_and_exclude_rare_pairs(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    counts = Counter(
        map(
            tuple,
            stage(read_raw(spark, data_dir))
            .select(*repeats.COMPLAINT_KEYS)
            .dropna()
            .collect(),
        )
    )
    rows = queries.approx_heavy_hitters(spark, data_dir).collect()
    total = counts.total()
    assert {row[:2] for row in rows} >= {
        pair for pair, count in counts.items() if count >= 0.01 * total
    }
    for row in rows:
        assert row.total_deliveries == total
        assert (
            abs(row.approx_deliveries - counts[row[:2]])
            <= 0.005 * total
            <= counts[row[:2]]
        )


@pytest.mark.parametrize(
    "limits",
    [
        {"crowded_bucket": 10**6},
        {"crowded_bucket": 5},
        {"crowded_bucket": 2, "tile_rows": 7},
    ],
    ids=["pairs", "trees", "tiles and piles"],
)
def test_nearby_repeats_match_brute_force_on_coincident_and_random_points(
    spark, limits
):
    rng, rows = random.Random(5), []
    for number in range(700):
        point = rng.choice(
            [
                (600, 600),
                (600, 900),
                (780, 840),
                (rng.randrange(1, 1500), rng.randrange(1, 1500)),
            ]
        )
        created = at("2024-03-01") + timedelta(hours=6 * rng.randrange(60))
        rows.append(
            (
                f"R{number}",
                rng.choice("TTTU"),
                rng.choice("aaabc"),
                *map(float, point),
                created,
            )
        )
    expected = []
    for number, sr_type, address, *point, created in rows:
        earlier_rows = [
            row
            for row in rows
            if row[5] < created and (created.date() - row[5].date()).days <= 3
        ]
        candidates = [
            (math.dist(point, row[3:5]), created - row[5], row[0])
            for row in earlier_rows
            if row[1] == sr_type and row[2] != address
        ]
        if neighbours := [candidate for candidate in candidates if candidate[0] <= 300]:
            expected.append(
                (
                    number,
                    sr_type,
                    len(neighbours),
                    min(neighbours)[2],
                    min(neighbours)[0],
                )
            )
    columns = "sr_number string, sr_type string, street_address string, x_coordinate double, y_coordinate double"
    assert_same_rows(
        find_nearby_repeats(
            create_df(spark, rows, f"{columns}, created_date timestamp_ntz"), **limits
        ),
        expected,
    )
