"""Exact percentiles of large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the `count`, `mean`, `max` and named percentiles of an integer-valued column for each group.

    Percentile p is at position p * (n - 1) in the sorted values, linearly interpolated between neighbours.
    Nulls are ignored. Rows are counted per value before the shuffle, so the cost of a group depends on its
    number of distinct values rather than its row count.
    """
    histogram_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_weight"))
    )
    window = Window.partitionBy(*keys)
    cumulative_df = histogram_df.withColumns(
        {
            "_through": F.sum("_weight").over(window.orderBy(value_col)),
            "_total": F.sum("_weight").over(window),
        }
    )

    def get_value_at(position: Column) -> Column:
        return F.min(when(col("_through") > position, col(value_col)))

    def interpolate_percentile(quantile: float) -> Column:
        position = (col("_total") - 1) * float(quantile)
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        return lower + F.max(position - floor(position)) * (upper - lower)

    return cumulative_df.groupBy(*keys).agg(
        F.sum("_weight").alias("count"),
        (
            F.sum(col(value_col).cast("double") * col("_weight")) / F.sum("_weight")
        ).alias("mean"),
        F.max(value_col).alias("max"),
        *(
            interpolate_percentile(quantile).alias(name)
            for name, quantile in quantiles.items()
        ),
    )
