"""Upserts and high-water mark filtering for incremental loads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardworks.functions.dates import timestamp_ntz_lit
from wardworks.operators.frames import scalar
from wardworks.operators.joins import join_null_safe


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `target_df` with `updates_df` applied, replacing rows with matching keys and inserting the rest."""
    return join_null_safe(
        target_df, updates_df.select(*keys), keys, "left_anti"
    ).unionByName(updates_df)


def since_high_water_mark(
    source_df: DataFrame,
    source_time: Column,
    target_df: DataFrame | None,
    target_time: Column,
) -> DataFrame:
    """Return the source rows at or after the target's latest timestamp, or all rows if there is none."""
    high_water_mark = (
        None if target_df is None else scalar(target_df, F.max(target_time))
    )
    return (
        source_df
        if high_water_mark is None
        else source_df.filter(source_time >= timestamp_ntz_lit(high_water_mark))
    )
