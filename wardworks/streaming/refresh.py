"""Incremental warehouse refresh from a landing zone, using the streaming checkpoint in place of the cursor."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from wardworks.models.staging import staged_value
from wardworks.models.wards import WardMap
from wardworks.operators.frames import run_concurrently
from wardworks.plans.warehouse import Load, Warehouse
from wardworks.schemas import REQUEST_KEY
from wardworks.streaming.landing import Landing, catch_up


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def refresh_from_landing(
    landing: Landing,
    folder: str,
    maps: Sequence[WardMap] | None = None,
    clock: Callable[[], datetime] = _utc_now,
) -> bool:
    """Merge all available raw deliveries into the warehouse, then run the quality checks and publish it.

    Deliveries without a request number stay in the raw table and are copied to the quarantine table. A new
    warehouse requires `maps`. Returns whether all error-severity checks passed.
    """
    warehouse = Warehouse(landing.spark, folder)
    if maps is not None:
        warehouse.require_ward_maps(maps)
    catch_up(
        landing.stream(),
        warehouse.folder,
        partial(_merge_batch, warehouse, clock),
        cached=False,
    )
    return warehouse.check_and_publish()


def _merge_batch(
    warehouse: Warehouse, clock: Callable[[], datetime], batch: DataFrame, label: str
) -> None:
    load = _get_or_create_load(warehouse, f"stream-{label}", clock())
    warehouse.raw.append(batch, load.label)
    null_key_df = warehouse.raw.read_labelled(load.label).filter(
        staged_value(REQUEST_KEY).isNull()
    )
    run_concurrently(
        warehouse.spark,
        partial(warehouse.quarantine.append, null_key_df, load.label),
        warehouse.merge_pending,
    )


def _get_or_create_load(warehouse: Warehouse, source: str, now: datetime) -> Load:
    """Return a replayed batch's original load, or a new load timestamped after all others regardless of clock skew."""
    loads = warehouse.loads()
    for load in loads:
        if load.source == source:
            return load
    return Load(
        max([now, *(load.run_time + timedelta(microseconds=1) for load in loads)]),
        source,
    )
