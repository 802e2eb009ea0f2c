"""Tests for physical plan properties that affect job scalability."""

import re

import pytest
from pyspark.sql.functions import lit

from tests.support.compare import get_executed_plan
from wardworks.analyses import queries as analyses
from wardworks.inputs import FIRST_RUN_END, read_raw, split_loads
from wardworks.models.staging import current_requests
from wardworks.storage.tables import KeyedTable


def scanned_columns(plan):
    return [
        set(re.findall(r"(\w+)#", scan))
        for scan in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]


def test_narrow_query_prunes_columns_and_drops_stale_deliveries_before_shuffle(
    spark, sample_dir
):
    plan = get_executed_plan(
        current_requests(read_raw(spark, sample_dir)).groupBy("ward_id").count()
    )
    assert scanned_columns(plan) == [
        {
            "delivery_id",
            "loaded_at",
            "sr_number",
            "created_date",
            "last_modified_date",
            "ward",
        }
    ]
    assert re.search(
        r"Exchange hashpartitioning\(sr_number.*\n.*WindowGroupLimit .* Partial", plan
    )


def test_load_time_filter_is_pushed_down_to_scan(spark, sample_dir):
    first_run_df, _ = split_loads(read_raw(spark, sample_dir), FIRST_RUN_END)
    assert "LessThan(loaded_at" in get_executed_plan(current_requests(first_run_df, []))


@pytest.mark.parametrize(
    "query",
    [
        analyses.resolution_trend,
        analyses.repeat_complaints,
        analyses.redistricting_shift,
        analyses.window_repeat_flag,
        analyses.slowest_areas,
        analyses.open_backlog_daily,
        analyses.volume_rollup,
        analyses.status_transitions,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_single_scan_and_no_python_udf_or_cartesian_product(
    spark, sample_dir, query
):
    plan = get_executed_plan(query(spark, sample_dir))
    assert len(scanned_columns(plan)) == 1
    assert not re.search("Python|MapInArrow|Cartesian|NestedLoop", plan)


def test_recurrence_uses_sliced_window_without_join_rescan_or_python_udf(
    spark, sample_dir
):
    plan = get_executed_plan(analyses.recurrence_after_completion(spark, sample_dir))
    assert re.search(r"Window .*\[sr_type#\d+, street_address#\d+, _slice#\d+\]", plan)
    assert not re.search(
        r"hashpartitioning\(sr_type|Join|FileScan|Python|MapInArrow|Cartesian", plan
    )


def test_reading_small_upserts_does_not_shuffle_the_table(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"])
    for size in (100_000, 10):
        table.upsert(spark.range(size).withColumn("size", lit(size)))
    assert "Exchange hashpartitioning" not in get_executed_plan(table.read())
