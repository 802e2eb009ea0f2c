"""Warehouse repair jobs: roll back failed loads and restore a lost raw table."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, struct

from wardworks.functions.logic import present
from wardworks.models import lifecycle
from wardworks.models.dimensions import LOCATION, SERVICE_TYPE
from wardworks.models.fact import FACT_INPUTS, build_fact
from wardworks.models.staging import (
    deliveries_for_batch_keys,
    current_requests,
    stage,
    staged_value,
)
from wardworks.operators.frames import run_concurrently
from wardworks.operators.joins import broadcast_if_small
from wardworks.plans.jobs import Outcome, RunResult, content_order, fingerprint
from wardworks.plans.warehouse import LINEAGE_COLUMNS, Load, Warehouse
from wardworks.quality import gate
from wardworks.schemas import REQUEST_KEY
from wardworks.sources.alignment import read_parquet_by_name
from wardworks.storage import paths
from wardworks.storage.scratch import materialize, scratch_space


def roll_back_failed_loads(
    spark: SparkSession, folder: str, run_time: datetime
) -> RunResult:
    """Remove every load that contains a null request key from the raw, fact and request history tables.

    The deliveries are first archived in `withdrawn_deliveries`. Affected requests are then rebuilt from their
    remaining deliveries, with one version per load; dimensions are unchanged. The raw table is rewritten last,
    so an interrupted rollback is completed by the next run.
    """
    warehouse = Warehouse(spark, folder)
    load = Load(run_time, "withdrawal")
    raw = warehouse.raw.read()
    before = gate.inspect(raw)
    if before.outcome != gate.NULL_KEYS:
        passed = warehouse.check_and_publish()
        return RunResult(
            Outcome.SKIPPED,
            0,
            passed,
            gate_before=before.outcome,
            gate_after=before.outcome,
        )

    warehouse.merge_pending()
    failed_loads = broadcast_if_small(
        raw.filter(~present(REQUEST_KEY)).select("loaded_at").distinct()
    )
    withdrawn, remaining = (
        raw.join(failed_loads, "loaded_at", how).select(raw.columns)
        for how in ("semi", "anti")
    )
    already_archived = warehouse.withdrawn.read_if_exists() or withdrawn.limit(0)
    warehouse.withdrawn.append(
        withdrawn.join(already_archived, ["delivery_id", "loaded_at"], "left_anti")
    )
    with scratch_space(spark, "withdrawal") as space:
        label = f"{load.label}-{fingerprint(warehouse.raw.folders())}"
        keys = materialize(
            stage(withdrawn, [REQUEST_KEY]).select(REQUEST_KEY).dropna().distinct(),
            space,
        )
        _rebuild_requests(
            warehouse,
            keys,
            materialize(deliveries_for_batch_keys(remaining, keys), space),
            label,
        )
    warehouse.raw.replace(remaining)

    after, passed = run_concurrently(
        spark, partial(gate.inspect, warehouse.raw.read()), warehouse.check_and_publish
    )
    removed_count = before.row_count - after.row_count
    return RunResult(
        Outcome.WITHDRAWN,
        removed_count,
        passed,
        gate_before=before.outcome,
        gate_after=after.outcome,
    )


def restore_raw(
    spark: SparkSession, landing_dir: str, folder: str, run_time: datetime
) -> RunResult:
    """Rebuild the raw table from all Parquet files in a landing directory, even if their schemas differ.

    No rows are rejected or merged; the quality gate's outcome is only reported. A rerun adds no rows, and fails
    if the landing data has changed.
    """
    if not paths.exists(spark, str(landing_dir)):
        raise FileNotFoundError(f"No such landing folder: {landing_dir}")
    warehouse = Warehouse(spark, folder)
    load = next((load for load in warehouse.loads() if load.source == "restore"), None)
    if warehouse.raw.exists() and not load:
        raise ValueError(f"{warehouse.folder} still has its raw table")

    batch = read_parquet_by_name(spark, [str(landing_dir)])
    # Delivery IDs only break ties between rows with the same request key and change time.
    tie_key = struct(
        staged_value(REQUEST_KEY),
        coalesce(*map(staged_value, ("last_modified_date", "created_date"))),
    )
    warehouse.append_batch(
        batch, [content_order()], load or Load(run_time, "restore"), among=tie_key
    )
    gate_result = gate.inspect(warehouse.raw.read())
    return RunResult(
        Outcome.SKIPPED if load else Outcome.LOADED,
        gate_result.row_count,
        gate_after=gate_result.outcome,
    )


def _rebuild_requests(
    warehouse: Warehouse, affected_keys: DataFrame, remaining: DataFrame, label: str
) -> None:
    spark = warehouse.spark
    fact = warehouse.fact
    history = warehouse.request_history
    first_loads = (
        stage(remaining, [REQUEST_KEY])
        .groupBy(REQUEST_KEY)
        .agg(F.min("loaded_at").alias("first_loaded_at"))
    )
    requests = current_requests(remaining, FACT_INPUTS).join(first_loads, REQUEST_KEY)

    def rebuild_fact() -> None:
        lookups = SERVICE_TYPE.key_lookup(
            warehouse.service_types.read()
        ), LOCATION.key_lookup(warehouse.locations.read())
        fact_rows = build_fact(
            requests, *lookups, warehouse.ward_maps(), also=LINEAGE_COLUMNS
        )
        fact.restate_matching(affected_keys, REQUEST_KEY, fact_rows, label)

    def rebuild_history() -> None:
        history.restate_matching(
            affected_keys, REQUEST_KEY, lifecycle.replay_lifecycle(remaining), label
        )

    run_concurrently(spark, rebuild_fact, rebuild_history)
