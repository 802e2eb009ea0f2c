"""Approximate metrics from mergeable sketches, for dashboards over very large tables."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    to_json,
    year,
)

from wardworks.analyses.repeats import COMPLAINT_KEYS
from wardworks.analyses.resolution import PERCENTILES, get_completed_requests
from wardworks.functions.logic import present

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14


def approximate_quantiles(requests: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate median and tail completion times per area. The row with a null area is the town-wide rollup."""
    durations = get_completed_requests(requests).filter(present("community_area_id"))
    estimates = percentile_approx(
        "hours", list(PERCENTILES.values()), math.ceil(1 / rank_error)
    )
    return durations.rollup("community_area_id").agg(
        count("*").alias("requests"),
        *(
            estimates[index].cast("double").alias(name)
            for index, name in enumerate(PERCENTILES)
        ),
    )


def address_sketches(requests: DataFrame) -> DataFrame:
    """Compute the request count and a HyperLogLog sketch of addresses per service type and creation year."""
    return (
        requests.filter(
            present("sr_type", "created_date") & (col("street_address") != "")
        )
        .groupBy("sr_type", year("created_date").alias("created_year"))
        .agg(
            count("*").alias("requests"),
            hll_sketch_agg("street_address", _HLL_PRECISION).alias("sketch"),
        )
    )


def address_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct addresses per type and year from `address_sketches`. Rows with a null year cover all years."""
    yearly_keys = ["sr_type", "created_year"]
    return sketches.groupingSets([yearly_keys, ["sr_type"]], *yearly_keys).agg(
        F.sum("requests").alias("requests"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_addresses"),
    )


def heavy_hitters(staged: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find type and address pairs with at least `min_share` of all records. Pairs below half that are never returned.

    Each task keeps one fixed-size frequent-items sketch, so no input rows are shuffled. The estimation error is
    less than a tenth of `min_share`.
    """
    threshold = 0.75 * min_share
    k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(40 / min_share)
    top_k = call_function(
        "approx_top_k", to_json(array(*COMPLAINT_KEYS)), lit(k), lit(max_items_tracked)
    )
    pair = from_json("item", "array<string>")
    return (
        staged.filter(present(*COMPLAINT_KEYS))
        .agg(top_k.alias("top"), count("*").alias("total_deliveries"))
        .select(inline("top"), "total_deliveries")
        .filter(col("count") >= threshold * col("total_deliveries"))
        .select(
            *(pair[index].alias(name) for index, name in enumerate(COMPLAINT_KEYS)),
            col("count").alias("approx_deliveries"),
            "total_deliveries",
        )
    )
