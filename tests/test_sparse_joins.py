"""Compare sparse joins, which shuffle only candidate rows, with standard joins."""

import pytest
from pyspark.sql.functions import col

from tests.support.compare import assert_same_rows, get_executed_plan
from tests.support.rows import create_df
from wardworks.operators import joins
from wardworks.operators.key_filter import split_by_keys
from wardworks.storage.tables import KeyedTable

JOIN_STRATEGIES = {
    "broadcast": {},
    "filtered": {"BROADCAST_LIMIT_BYTES": -1},
    "shuffled": {"BROADCAST_LIMIT_BYTES": -1, "MAX_USEFUL_KEYS": -1},
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("path", JOIN_STRATEGIES)
def test_each_strategy_matches_standard_join(spark, monkeypatch, path, how):
    for name, value in JOIN_STRATEGIES[path].items():
        monkeypatch.setattr(joins, name, value)
    edge_cases = [(0, None, "a"), (0, 1, None), (1, 1, "a"), (1, 1, "a")]
    left_df = create_df(
        spark,
        edge_cases + [(n, n % 50, "ab"[n % 2]) for n in range(200)],
        "n int, k long, s string",
    )
    right_df = create_df(
        spark,
        [*edge_cases, (7, 4, "a"), (8, 4, "b"), (9, 99, "a")],
        "v int, k long, s string",
    )
    actual = joins.join_sparse(left_df, right_df, ["k", "s"], how)
    expected = left_df.join(right_df, ["k", "s"], how)
    assert actual.columns == expected.columns
    assert_same_rows(actual, expected.collect())


def test_join_keys_of_different_types_match(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    assert_same_rows(
        joins.restrict_to_keys(
            spark.range(9), create_df(spark, [(3,)], "id int"), ["id"]
        ),
        [(3,)],
    )


def test_join_sparse_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="how must be"):
        joins.join_sparse(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize(
    ("expected_keys", "most_strangers"), [(2_000, 1_000), (0, 198_000)]
)
def test_key_filter_has_no_false_negatives_and_few_false_positives_unless_saturated(
    spark, expected_keys, most_strangers
):
    df = spark.range(200_000)
    is_member = col("id") % 100 == 0
    candidates_df, unmatched_df = split_by_keys(
        df, df.filter(is_member), ["id"], expected_keys
    )
    assert candidates_df.filter(is_member).count() == 2_000
    assert candidates_df.filter(~is_member).count() <= most_strangers
    assert candidates_df.count() + unmatched_df.count() == 200_000


def test_empty_key_filter_matches_no_rows(spark):
    assert [
        df.count() for df in split_by_keys(spark.range(5), spark.range(0), ["id"], 0)
    ] == [0, 5]


def test_read_matching_filters_keys_before_applying_large_upserts(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = KeyedTable(session, tmp_path, ["id"])
    for version, ids in enumerate([range(100), range(0, 120, 2), range(0, 120, 3)]):
        table.upsert(
            create_df(session, [(n, version) for n in ids], "id long, version int")
        )
    lookup_keys_df = create_df(session, zip([1, 2, 2, 6, 104, 500, None]), "id long")

    matched_df = table.read_matching(lookup_keys_df, "id")
    assert_same_rows(matched_df, [(1, 0), (2, 1), (6, 2), (104, 1)])
    plan = get_executed_plan(matched_df)
    assert (
        plan.index("LeftAnti")
        < plan.index("Exchange hashpartitioning")
        < plan.index("LeftSemi")
    )
    with pytest.raises(ValueError, match="not among the keys"):
        table.read_matching(matched_df, "version")


def test_low_broadcast_share_falls_back_to_sort_merge_join(spark):
    joined_df = joins.join_sparse(
        spark.range(900), spark.range(0, 900, 3), ["id"], broadcast_share=1e-6
    )
    assert_same_rows(joined_df, list(zip(range(0, 900, 3))))
    assert "SortMergeJoin" in get_executed_plan(joined_df)


@pytest.mark.parametrize("path", JOIN_STRATEGIES)
def test_exclude_known_keys_matches_anti_join(spark, monkeypatch, path):
    for name, value in JOIN_STRATEGIES[path].items():
        monkeypatch.setattr(joins, name, value)
    df = create_df(
        spark,
        [(1, "a"), (2, "b"), (2, "b"), (3, "c"), (None, "d")],
        "id long, text string",
    )
    unmatched_df = joins.exclude_known_keys(
        df, create_df(spark, zip([1, 3, 3, None]), "id long"), "id"
    )
    assert_same_rows(unmatched_df, [(2, "b"), (2, "b"), (None, "d")])
    assert ("Exchange hashpartitioning" in get_executed_plan(unmatched_df)) == (
        path != "broadcast"
    )
