"""Deduplication and top-N selection per key.

Spark applies a rank filter both before and after the shuffle, so each input partition shuffles only its own
top-ranked rows and a skewed key never sends all its rows to one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    keep_ties: bool = False,
) -> DataFrame:
    """Return the latest row for each key, ranked by `order_by` descending with nulls last."""
    window = Window.partitionBy(*keys).orderBy(*map(desc_nulls_last, order_by))
    rank = F.rank() if keep_ties else F.row_number()
    return (
        df.withColumn("_rank", rank.over(window))
        .filter(col("_rank") == 1)
        .drop("_rank")
    )


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the top `limit` rows for each key by `order_by`, numbered from 1 in `rank_column`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= limit)
