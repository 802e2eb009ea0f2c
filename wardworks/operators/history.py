"""Slowly changing dimension (SCD) Type 2 operators.

A history has one row per version of a key, valid over `[valid_from, valid_to)`; the open version has a null
`valid_to`. Both versioning operators take snapshots with at most one row per key and run, and return the rows to
upsert by key and `valid_from`: new versions and the stored versions they close. Any number of runs is applied in
one pass, each window partition holds one row per run, and reapplying a run returns no rows. Keys missing from
later snapshots stay open.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    first,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from wardworks.functions.logic import holds
from wardworks.operators.joins import restrict_to_keys


def open_versions(history: DataFrame) -> DataFrame:
    """Return the current version of each key."""
    return history.filter(col("valid_to").isNull())


def valid_at(timestamp: Column) -> Column:
    """Return whether a version was valid at `timestamp`."""
    return (col("valid_from") <= timestamp) & ~holds(col("valid_to") <= timestamp)


def versions_by_timestamp(
    history: DataFrame | None,
    snapshots: DataFrame,
    keys: Sequence[str],
    updated_at: Column,
    run_column: str,
) -> DataFrame:
    """Create a version, valid from `updated_at`, whenever that timestamp is later than in all prior runs.

    `run_column` orders the snapshots and is dropped from the result. Rows with a null `updated_at` are ignored.
    """
    timestamped = snapshots.withColumn("valid_from", updated_at).filter(
        col("valid_from").isNotNull()
    )
    run_window = _run_order_window(keys, run_column)
    high_water_mark = F.max("valid_from").over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_version = ~holds(col("valid_from") <= high_water_mark)
    return _changed_versions(
        _union_with_open_versions(history, timestamped, keys),
        starts_version,
        run_window,
    ).drop(run_column)


def versions_by_comparison(
    history: DataFrame | None,
    snapshots: DataFrame,
    keys: Sequence[str],
    tracked_columns: Sequence[str],
    run_column: str,
) -> DataFrame:
    """Create a version whenever a tracked column differs from the open version, using null-safe equality.

    `run_column` holds each snapshot's run time and becomes `valid_from`.
    """
    timeline = _union_with_open_versions(
        history, snapshots.withColumnRenamed(run_column, "valid_from"), keys
    )
    run_window = _run_order_window(keys, "valid_from")
    if history is not None:
        high_water_mark = F.max(when(col("_stored"), col("valid_from"))).over(
            run_window
        )
        is_pending = col("_stored") | ~holds(col("valid_from") <= high_water_mark)
        timeline = (
            timeline.withColumn("_pending", is_pending)
            .filter("_pending")
            .drop("_pending")
        )
    state = struct(*tracked_columns)
    return _changed_versions(
        timeline, ~state.eqNullSafe(lag(state).over(run_window)), run_window
    )


def _run_order_window(keys: Sequence[str], run_column: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(desc("_stored"), run_column)


def _union_with_open_versions(
    history: DataFrame | None, snapshots: DataFrame, keys: Sequence[str]
) -> DataFrame:
    incoming = snapshots.withColumns(
        {"version_no": lit(None).cast("int"), "_stored": lit(False)}
    )
    if history is None:
        return incoming
    stored = restrict_to_keys(open_versions(history), snapshots, keys).withColumn(
        "_stored", lit(True)
    )
    common_columns = [name for name in incoming.columns if name in stored.columns]
    return incoming.unionByName(
        stored.select(*common_columns), allowMissingColumns=True
    )


def _changed_versions(
    timeline: DataFrame, starts_version: Column, run_window: WindowSpec
) -> DataFrame:
    versions = timeline.withColumn("_opens", starts_version).filter("_opens")
    first_version_no = coalesce(first("version_no").over(run_window), lit(1))
    numbered_versions = versions.withColumns(
        {
            "version_no": first_version_no + row_number().over(run_window) - 1,
            "valid_to": lead("valid_from").over(run_window),
        }
    )
    return numbered_versions.filter(~col("_stored") | col("valid_to").isNotNull()).drop(
        "_stored", "_opens"
    )
