"""Tests for the generic operators against brute-force implementations, using random data with many ties."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import asc_nulls_last, col, lit, repeat, spark_partition_id

from tests.support.compare import assert_same_rows
from tests.support.rows import at, create_df
from wardworks.operators import graph, history, joins, merge, sequences, spatial
from wardworks.operators.frames import run_concurrently
from wardworks.operators.numbering import with_row_number
from wardworks.operators.percentiles import exact_percentiles


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture(params=["broadcast", "shuffled"])
def cluster(request, spark, monkeypatch):
    """Return a session with partition coalescing disabled, so small inputs span multiple partitions.

    The 'shuffled' variant also disables broadcast joins to simulate execution at scale.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    if request.param == "shuffled":
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    return session


def random_timestamp(rng):
    return at("2024-03-09") + timedelta(minutes=20 * rng.randrange(200))


def test_row_numbers_are_contiguous_across_partitions(cluster, rng):
    values = rng.sample(range(10_000), 500)
    df = create_df(cluster, [(value,) for value in [*values, None]], "value int")
    numbered_df = with_row_number(df, [asc_nulls_last("value")], "position", after=40)
    assert_same_rows(
        numbered_df,
        [(value, n) for n, value in enumerate([*sorted(values), None], start=41)],
    )


def test_percentiles_interpolate_like_numpy(spark, rng):
    groups = {"one": [5], "two": [-3, 4], None: [rng.randrange(20) for _ in range(301)]}
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    result_df = exact_percentiles(
        create_df(spark, rows, "key string, value long"),
        ["key"],
        "value",
        {"a": 0.5, "b": 0.99},
    )
    expected = [
        (
            key,
            len(values),
            float(np.mean(values)),
            max(values),
            *np.percentile(values, [50, 99]).tolist(),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(result_df, expected)


def test_predecessors_are_found_within_and_across_slices(cluster, rng):
    rows = [
        (rng.choice(["hot"] * 8 + ["cold", None]), random_timestamp(rng), row_id)
        for row_id in range(600)
    ]
    last_id_by_key, expected = {}, []
    for key, time, row_id in sorted(rows, key=lambda row: row[1:]):
        expected.append((row_id, last_id_by_key.get(key)))
        last_id_by_key[key] = row_id
    df = create_df(cluster, rows, "key string, time timestamp_ntz, id int")
    assert_same_rows(
        sequences.with_predecessor(df, ["key"], "time", "id", "before").select(
            "id", "before.id"
        ),
        expected,
    )


def test_first_row_after_cutoff_excludes_self_matches(cluster, rng):
    rows = []
    for row_id in range(500):
        time = random_timestamp(rng)
        cutoff = rng.choice(
            [
                None,
                random_timestamp(rng),
                time,
                time - timedelta(minutes=rng.choice([1, 90])),
            ]
        )
        rows.append(
            (
                rng.choice([0] * 10 + list(range(20))),
                rng.choice([time] * 9 + [None]),
                row_id,
                cutoff,
            )
        )
    expected = []
    for key, _, row_id, cutoff in rows:
        if cutoff:
            candidates = [
                (time, other)
                for k, time, other, _ in rows
                if k == key and other != row_id and time and time > cutoff
            ]
            expected.append(
                (key, row_id, cutoff, *reversed(min(candidates, default=(None, None))))
            )
    df = create_df(
        cluster, rows, "key int, time timestamp_ntz, id int, moment timestamp_ntz"
    )
    assert_same_rows(
        sequences.first_other_after(df, ["key"], "time", "id", "moment"), expected
    )


def test_tied_timestamps_span_partitions_and_lookups_skip_empty_slices(cluster):
    opened = at("2024-01-01")
    closed = at("2024-01-02")
    later = at("2024-01-03")
    rows = [(0, opened, row_id, closed) for row_id in range(2000)] + [
        (0, later, 2000, closed),
        (0, later, 2001, None),
    ]
    df = create_df(
        cluster, rows, "key int, time timestamp_ntz, id int, moment timestamp_ntz"
    )
    predecessors_df = sequences.with_predecessor(df, ["key"], "time", "id", "before")
    assert_same_rows(
        predecessors_df.select("id", "before.id"),
        [(0, None), *((n + 1, n) for n in range(2001))],
    )
    successors_df = sequences.first_other_after(df, ["key"], "time", "id", "moment")
    assert_same_rows(
        successors_df.groupBy("next_id").count(), [(2000, 2000), (2001, 1)]
    )
    for result_df in (predecessors_df, successors_df):
        assert (
            len(
                {
                    row.task
                    for row in result_df.withColumn(
                        "task", spark_partition_id()
                    ).collect()
                }
            )
            > 2
        )


def test_nearest_site_is_exact_in_and_around_dense_grid_cells(cluster, rng):
    def sample_points(count, mean, stddev):
        return [
            tuple(float(round(rng.gauss(mean, stddev))) for _ in "xy")
            for _ in range(count)
        ]

    sites = [
        (*point, rng.randrange(9))
        for point in sample_points(3000, 200, 12)
        + sample_points(100, 0, 600)
        + [(1e300, 0.0)]
    ]
    points = {*sample_points(150, 200, 60), *sample_points(150, 0, 600), (1e300, 100.0)}
    nearest = {
        point: min((math.dist(point, site[:2]), site[2]) for site in sites)
        for point in points
    }
    result_df = spatial.nearest_site(
        create_df(cluster, points, "x double, y double"),
        create_df(cluster, sites, "x double, y double, tag int"),
        "x",
        "y",
        "tag",
        100,
    )
    assert_same_rows(
        result_df,
        [(*point, *best) for point, best in nearest.items() if best[0] <= 100],
    )


def test_connected_components_are_correct_when_edges_span_many_tasks(cluster, rng):
    path = pairwise(rng.sample(range(400), 400))
    star = [(500, leaf) for leaf in range(501, 700)]
    edges = [
        *path,
        *star,
        *((rng.randrange(700, 1000), rng.randrange(700, 1000)) for _ in range(160)),
        (2000, 2000),
    ]
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    result_df = graph.connected_components(
        create_df(cluster, [*edges, (1, None)], "src long, dst long"),
        edges_per_task=100,
    )
    assert_same_rows(
        result_df,
        [
            (node, min(members))
            for node, members in components.items()
            if len(members) > 1
        ],
    )


def test_chains_of_any_depth_are_classified_as_resolved_dangling_or_cycle(cluster, rng):
    parents = {
        0: None,
        **{node: node - 1 for node in range(1, 300)},
        300: 300,
        301: 302,
        302: 301,
        303: 301,
        304: 9999,
    }
    parents |= {
        node: rng.choice([None, *rng.sample(range(290, 520), 9)])
        for node in range(305, 500)
    }

    def find_root(node):
        for depth in range(len(parents)):
            if parents[node] not in parents:
                return "resolved" if parents[node] is None else "dangling", node, depth
            node = parents[node]
        return "cycle", None, None

    result_df = graph.find_chain_roots(
        create_df(cluster, parents.items(), "node int, parent int")
    )
    assert_same_rows(
        result_df,
        [
            (node, *find_root(node))
            for node, parent in parents.items()
            if parent is not None
        ],
    )


@pytest.mark.parametrize(
    "versions",
    [
        lambda history_df, source_df: history.versions_by_comparison(
            history_df, source_df, ["key"], ["value"], "run"
        ),
        lambda history_df, source_df: history.versions_by_timestamp(
            history_df, source_df, ["key"], col("value"), "run"
        ),
    ],
    ids=["comparison", "timestamp"],
)
def test_incremental_scd2_matches_full_rebuild_and_is_idempotent(spark, rng, versions):
    rows = [
        (key, rng.choice([None, 1, 2, 3]), rng.random(), run)
        for key in range(60)
        for run in rng.sample(range(4), 3)
    ]
    source_df = create_df(spark, rows, "key int, value int, unwatched double, run int")
    history_df = None
    for run in range(4):
        changes_df = versions(history_df, source_df.filter(source_df.run == run))
        history_df = (
            changes_df
            if history_df is None
            else merge.upsert(history_df, changes_df, ["key", "valid_from"])
        ).checkpoint()
    assert_same_rows(history_df, versions(None, source_df))
    assert versions(history_df, source_df).isEmpty()

    versions_by_key = defaultdict(list)
    for version in history_df.orderBy("version_no").collect():
        versions_by_key[version.key].append(version)
    for chain in versions_by_key.values():
        assert [version.valid_to for version in chain] == [
            *(version.valid_from for version in chain[1:]),
            None,
        ]


def test_lookup_is_broadcast_only_below_size_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 100_000)

    def get_join_plan(text_length):
        lookup_df = spark.range(10).withColumn("text", repeat(lit("x"), text_length))
        return (
            spark.range(10**9)
            .join(joins.broadcast_if_small(lookup_df), "id")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    assert "BroadcastHashJoin" in get_join_plan(100)
    assert "Broadcast" not in get_join_plan(100_000)


def test_inner_lookup_join_drops_unmatched_rows_and_left_join_keeps_them(cluster):
    fact_df = create_df(cluster, [(1, 1), (1, None), (9, 1)], "a int, b int")
    lookups = {
        key: create_df(cluster, [(1, key)], f"{key} int, {key}_name string")
        for key in "ab"
    }
    joined_dfs = [
        joins.join_lookups(fact_df, lookups, how).drop("a", "b")
        for how in ("inner", "left")
    ]
    assert_same_rows(joined_dfs[0], [("a", "b")])
    assert_same_rows(joined_dfs[1], [("a", "b"), ("a", None), (None, "b")])


def test_prior_period_value_is_null_when_period_is_missing(spark):
    df = create_df(
        spark,
        [("a", 2019, 1), ("a", 2021, 2), ("a", 2022, 3), ("b", 2020, 4)],
        "key string, year int, n int",
    )
    result_df = joins.with_prior_period(df, ["key"], "year", before="n")
    assert dict(result_df.select("n", "before").collect()) == {
        1: None,
        2: None,
        3: 2,
        4: None,
    }


def test_high_water_mark_is_inclusive_and_empty_target_selects_all_rows(spark):
    watermark = at("2024-03-10 02:30")
    time_col = col("time")
    df = create_df(
        spark,
        [(watermark + timedelta(seconds=n),) for n in (-1, 0, 1)] + [(None,)],
        "time timestamp_ntz",
    )
    targets = [df.limit(2), df.limit(0), None]
    assert [
        merge.since_high_water_mark(df, time_col, target, time_col).count()
        for target in targets
    ] == [2, 4, 4]


def test_run_concurrently_raises_after_remaining_steps_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
