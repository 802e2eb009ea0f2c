"""Batch jobs to build or bootstrap the warehouse, refresh it from the API or files, and apply new ward maps.

Each job takes its run time from the caller. To retry after a failure, rerun the job with the same run time.
"""

import hashlib
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from wardworks.models.staging import staged_value
from wardworks.models.wards import WardMap
from wardworks.operators.frames import run_concurrently, scalar
from wardworks.operators.joins import join_sparse, exclude_known_keys
from wardworks.plans.warehouse import Load, Warehouse
from wardworks.quality import gate
from wardworks.sources.alignment import align_to_raw
from wardworks.sources.api import ApiSource, land_incremental
from wardworks.sources.cursors import read_cursor, upsert_cursor
from wardworks.sources.uploads import land_files, get_paths_by_name
from wardworks.storage.scratch import checkpoint

_log = logging.getLogger(__name__)

# Parquet rows are unordered, so ties on change time are broken by these columns. The greatest value wins.
_UNORDERED_TIE_BREAKS = (
    "closed_date",
    "status",
    "created_date",
    "last_modified_date",
    "sr_type",
    "ward",
    "community_area",
    "zip_code",
)


class Outcome(StrEnum):
    """The final status of a run's batch."""

    LOADED = "loaded"
    SKIPPED = "skipped"
    REFUSED = "refused"
    WITHDRAWN = "withdrawn"


class Step(StrEnum):
    """Refresh steps, reported to the progress callback as they complete."""

    RAW_APPENDED = "raw_appended"
    FACT_MERGED = "fact_merged"
    CHECKED = "checked"


ProgressCallback = Callable[[Step], None]


@dataclass(frozen=True)
class RunResult:
    """The summary of a job run.

    Attributes:
        outcome: Whether the batch was loaded. A skipped or refused batch leaves all tables unchanged.
        rows: Number of rows fetched, landed, reassigned or withdrawn.
        checks_passed: Whether all error-severity checks passed, or None if no checks ran.
        cursor_before: For the daily job, the cursor that the fetch started from.
        cursor_after: For the daily job, the cursor that the next run will use.
        refused_files: For the manual job, the quality gate outcome for each rejected file.
        gate_before: For a repair, the quality gate outcome for the whole raw table before the repair.
        gate_after: For a repair, the quality gate outcome for the whole raw table after the repair.
    """

    outcome: Outcome
    rows: int
    checks_passed: bool | None = None
    cursor_before: str | None = None
    cursor_after: str | None = None
    refused_files: Mapping[str, str] | None = None
    gate_before: str | None = None
    gate_after: str | None = None


def _log_step(step: Step) -> None:
    _log.info("Completed step %s", step)


def build_warehouse(
    raw_df: DataFrame, maps: Sequence[WardMap], warehouse_dir: str, run_time: datetime
) -> RunResult:
    """Build, check and publish the warehouse from an existing raw table.

    Failed checks are reported but do not remove rows. Later builds append only records with a new `delivery_id`,
    so rebuilding from the same table is idempotent. Loading new records requires a new run time.
    """
    row_count = raw_df.count()
    warehouse = Warehouse(raw_df.sparkSession, warehouse_dir)
    load = Load(run_time, f"build-{row_count}")
    warehouse.require_next(load)
    aligned_df = align_to_raw(raw_df, keep=["delivery_id", "loaded_at"])
    if not warehouse.raw.exists():
        warehouse.set_ward_maps(maps)
        run_concurrently(
            warehouse.spark,
            partial(warehouse.raw.append, aligned_df, load.label),
            partial(warehouse.ledger.record_write, aligned_df, load.label, afresh=True),
            partial(warehouse.merge, aligned_df, load),
        )
    else:
        warehouse.require_ward_maps(maps)
        new_rows_df = exclude_known_keys(
            aligned_df, warehouse.raw.read(), "delivery_id"
        )
        if not new_rows_df.isEmpty():
            if load in warehouse.loads():
                raise ValueError(
                    f"The run at {run_time} has already stored other rows; build at a later run time"
                )
            warehouse.raw.append(new_rows_df, load.label)
        warehouse.merge_pending()
    return RunResult(Outcome.LOADED, row_count, warehouse.check_and_publish())


def refresh_from_api(
    spark: SparkSession,
    source: ApiSource,
    warehouse_dir: str,
    run_time: datetime,
    progress: ProgressCallback = _log_step,
    maps: Sequence[WardMap] | None = None,
) -> RunResult:
    """Run the daily job: fetch records after the stored cursor, validate and load them, and run the quality checks.

    The cursor is committed last, so it never advances past unloaded records. If the batch is already in the raw
    table, a retry resumes with it instead of calling the API again. A modification-time cursor is stored
    separately and initialized from the creation-time cursor. `maps` is required for a new warehouse.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    load = Load(run_time, f"api-{fingerprint(source.cursor_name)}")
    warehouse.require_next(load)
    cursors_df = warehouse.cursors.read_if_exists()
    cursor = source.default_cursor
    for name in dict.fromkeys([source.dataset, source.cursor_name]):
        cursor = read_cursor(cursors_df, name, cursor)
    if load in warehouse.loads():
        batch_df = warehouse.raw.read_labelled(load.label)
    else:
        batch_df = land_incremental(
            spark, source, cursor, warehouse.landing, load.label, run_time
        )
    gate_result = gate.inspect(batch_df)
    if gate_result.outcome != gate.OK:
        outcome = (
            Outcome.SKIPPED if gate_result.outcome == gate.EMPTY else Outcome.REFUSED
        )
        return RunResult(
            outcome, gate_result.row_count, cursor_before=cursor, cursor_after=cursor
        )

    checks_passed = _load(warehouse, batch_df, ["record_id"], load, progress, maps)
    next_cursor = max(
        cursor, scalar(batch_df, F.max(expr(source.cursor_text))) or cursor
    )
    upsert_cursor(warehouse.cursors, source.cursor_name, next_cursor, run_time)
    return RunResult(
        Outcome.LOADED, gate_result.row_count, checks_passed, cursor, next_cursor
    )


def refresh_from_files(
    spark: SparkSession,
    files: Mapping[str, str] | Iterable[str],
    warehouse_dir: str,
    run_time: datetime,
    progress: ProgressCallback = _log_step,
    maps: Sequence[WardMap] | None = None,
    multiline: bool = False,
) -> RunResult:
    """Run the manual job: load CSV exports and Parquet uploads, given as paths or a name-to-path mapping.

    Each file is accepted or rejected as a whole. The API cursor is unchanged. Once a run has stored any files, loading
    corrected files requires a later run time. With `multiline`, quoted fields may contain line breaks.
    """
    paths = get_paths_by_name(files)
    warehouse = Warehouse(spark, warehouse_dir)
    load = Load(run_time, f"files-{fingerprint(sorted(paths.items()))}")
    warehouse.require_next(load)
    upload = land_files(spark, paths, warehouse.landing, load.label, multiline)
    inventory_df = checkpoint(upload.inventory)
    rejected_df = inventory_df.filter(col("outcome") != gate.OK).select(
        "source_name", "outcome"
    )
    row_count = scalar(inventory_df, F.sum("row_count"))
    rejected_files = dict(rejected_df.collect())
    if rejected_files:
        _log.warning("Refused files: %s", rejected_files)
    if len(rejected_files) == len(paths):
        return RunResult(
            Outcome.REFUSED if row_count else Outcome.SKIPPED,
            row_count,
            refused_files=rejected_files,
        )

    tie_breaker = when(col("line_no").isNull(), content_order())
    accepted_df = join_sparse(
        upload.rows, rejected_df, ["source_name"], "left_anti"
    ).withColumn("content", tie_breaker)
    checks_passed = _load(
        warehouse,
        accepted_df,
        ["source_name", "line_no", "content"],
        load,
        progress,
        maps,
    )
    return RunResult(
        Outcome.LOADED, row_count, checks_passed, refused_files=rejected_files
    )


def bootstrap_warehouse(
    spark: SparkSession,
    files: Mapping[str, str] | Iterable[str],
    source: ApiSource,
    maps: Sequence[WardMap],
    warehouse_dir: str,
    run_times: tuple[datetime, datetime],
) -> tuple[RunResult, RunResult]:
    """Backfill a new warehouse from files at the first run time, then catch up from the API at the second.

    The first run that accepts rows creates the warehouse. `warehouse_dir` must be empty unless this is a retry.
    """
    if any(
        load.run_time not in run_times
        for load in Warehouse(spark, warehouse_dir).loads()
    ):
        raise ValueError(f"{warehouse_dir} already holds a warehouse")
    paths = get_paths_by_name(files)
    backfill_result = RunResult(Outcome.SKIPPED, 0)
    if paths:
        backfill_result = refresh_from_files(
            spark, paths, warehouse_dir, run_times[0], maps=maps
        )
    return backfill_result, refresh_from_api(
        spark, source, warehouse_dir, run_times[1], maps=maps
    )


def apply_ward_maps(
    spark: SparkSession, maps: Sequence[WardMap], warehouse_dir: str, run_time: datetime
) -> RunResult:
    """Run the redistricting job: store a new version of the ward map list and reassign the affected requests.

    In a new directory this initializes an empty warehouse, which any refresh job can then populate.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.set_ward_maps(maps)
    if not warehouse.fact.exists():
        return RunResult(Outcome.LOADED, 0)
    reassigned_df = warehouse.restate_wards(
        Load(run_time, f"maps-{fingerprint(list(maps))}")
    )
    return RunResult(
        Outcome.LOADED, reassigned_df.count(), warehouse.check_and_publish()
    )


def content_order() -> Column:
    """Return a tie-breaking sort key for raw rows that have no inherent order."""
    return struct(*map(staged_value, _UNORDERED_TIE_BREAKS))


def fingerprint(value: object) -> str:
    """Return a short hash of a job's input for use in a load label."""
    return hashlib.sha256(repr(value).encode()).hexdigest()[:12]


def _load(
    warehouse: Warehouse,
    batch_df: DataFrame,
    order_by: Sequence[str],
    load: Load,
    progress: ProgressCallback,
    maps: Sequence[WardMap] | None,
) -> bool:
    if maps is not None:
        warehouse.require_ward_maps(maps)
    warehouse.append_batch(batch_df, order_by, load)
    progress(Step.RAW_APPENDED)
    warehouse.merge_pending()
    progress(Step.FACT_MERGED)
    checks_passed = warehouse.check_and_publish()
    progress(Step.CHECKED)
    return checks_passed
