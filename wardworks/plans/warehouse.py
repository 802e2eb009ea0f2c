"""Warehouse tables and the load steps shared by all jobs.

There are no cross-table transactions. Instead, every step is idempotent: each write is tagged with its load's label
and skipped if that label already exists, so an interrupted job can be completed by rerunning it. Retrying a load
with different rows than it originally stored raises an error.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, to_json, xxhash64

from wardworks.functions.dates import timestamp_ntz_lit
from wardworks.functions.logic import holds, present
from wardworks.models import lifecycle, wards
from wardworks.models.calendar import build_calendar
from wardworks.models.dimensions import LOCATION, SERVICE_TYPE, dimension_values
from wardworks.models.fact import FACT_COLUMNS, FACT_INPUTS, build_fact, fact_table
from wardworks.models.staging import (
    LOAD_ORDER,
    current_requests,
    recency_key,
    stage,
    stage_in_plain_sql,
    staged_value,
)
from wardworks.models.star import Star
from wardworks.operators.frames import literal_rows, run_concurrently
from wardworks.operators.joins import PlaceholderLookup
from wardworks.operators.key_filter import split_by_keys
from wardworks.operators.numbering import with_ascending_id
from wardworks.quality import checks, suite
from wardworks.quality.ledger import CheckLedger
from wardworks.schemas import RAW_SCHEMA, REQUEST_COLUMNS, REQUEST_KEY, WARD_MAP_SCHEMA
from wardworks.storage.catalog import publish_lasting_view, publish_views
from wardworks.storage.scratch import materialize, scratch_space
from wardworks.storage.tables import KeyedTable, Table, format_time_label

# Stored on every fact row: its source delivery, the load time of the delivery that first inserted it,
# and its ward ID, which is needed to recompute the ward key when the maps change.
LINEAGE_COLUMNS = (*LOAD_ORDER, "first_loaded_at", "ward_id")

_MERGED_COLUMNS = FACT_INPUTS | frozenset(lifecycle.RECORDED_COLUMNS)


@dataclass(frozen=True)
class Load:
    """A job run, identified by its run time and source. A retry counts as the same load."""

    run_time: datetime
    source: str

    def __post_init__(self) -> None:
        if self.run_time.tzinfo is not None:
            raise ValueError(
                "A run time is a clock time without a zone, like the times of the requests"
            )

    @property
    def label(self) -> str:
        """The label that identifies this load's writes."""
        return f"{format_time_label(self.run_time)}-{self.source}"

    @classmethod
    def from_label(cls, label: str) -> "Load":
        """Parse a write label into a `Load`."""
        timestamp, _, source = label.partition("-")
        return cls(datetime.fromisoformat(timestamp), source)


class Warehouse:
    """Manages the warehouse tables stored under one root folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.landing = f"{self.folder}/landing"
        self.cursors = Table(spark, f"{self.folder}/watermark_control")
        self.maps = Table(spark, f"{self.folder}/ward_map_versions")
        self.raw = Table(spark, f"{self.folder}/raw_requests")
        self.quarantine = Table(spark, f"{self.folder}/keyless_deliveries")
        self.withdrawn = Table(spark, f"{self.folder}/withdrawn_deliveries")
        self.calendar = Table(spark, f"{self.folder}/dim_date")
        self.locations = Table(spark, f"{self.folder}/{LOCATION.name}")
        self.service_types = Table(spark, f"{self.folder}/{SERVICE_TYPE.name}")
        self.ward_history = KeyedTable(
            spark, f"{self.folder}/snp_dim_ward", wards.WARD_HISTORY_KEY
        )
        self.request_history = lifecycle.history_table(spark, self.folder)
        self.fact = fact_table(spark, self.folder)
        self.merged_loads = Table(spark, f"{self.folder}/merged_loads")
        self.quality_report = Table(spark, f"{self.folder}/quality_report")
        self.namespaces = Table(spark, f"{self.folder}/published_in")
        self.ledger = CheckLedger(spark, f"{self.folder}/check_ledger")

    def star(self) -> Star:
        """Read the stored star schema."""
        return Star(
            fact=self.fact.read(),
            service_types=self.service_types.read(),
            locations=self.locations.read(),
            wards=wards.ward_dimension(self.ward_history.read()),
            calendar=self.calendar.read(),
        )

    def model(self, name: str) -> DataFrame:
        """Read a model by its published name."""
        table, transform = self._definitions()[name]
        return transform(table.read())

    def models(self) -> dict[str, DataFrame]:
        """Return all models, keyed by published name."""
        return {name: self.model(name) for name in self._definitions()}

    def publish(self, namespace: str | None = None) -> None:
        """Publish each model as a temporary view, and as a persistent view in every namespace registered so far.

        Every job ends by publishing, so the persistent views reflect all later loads. They outlive the application
        if the catalog is persistent, such as a Hive metastore.
        """
        if namespace is not None:
            if not re.fullmatch(r"\w+", namespace, re.ASCII):
                raise ValueError(
                    f"A namespace holds only letters, digits and '_': {namespace!r}"
                )
            self.namespaces.append(
                literal_rows(self.spark, [(namespace,)], "namespace string"), namespace
            )
        publish_views(self.models())
        for schema in self.namespaces.labels():
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
            views = self._definitions().items()
            run_concurrently(
                self.spark,
                *(
                    partial(publish_lasting_view, *x, f"`{schema}`.{name}")
                    for name, x in views
                ),
            )

    def loads(self) -> list[Load]:
        """Return the loads appended to the raw table, oldest first."""
        return [Load.from_label(label) for label in self.raw.labels()]

    def require_next(self, load: Load) -> None:
        """Raise unless the load is a retry or later than all others, since history must be written in time order."""
        prior_loads = self.loads()
        if (
            prior_loads
            and load not in prior_loads
            and load.run_time <= prior_loads[-1].run_time
        ):
            raise ValueError(
                f"The run time {load.run_time} is not after the last load's, {prior_loads[-1].run_time}"
            )

    def ward_maps(self) -> list[wards.WardMap]:
        """Return the stored ward maps."""
        if not self.maps.exists():
            raise FileNotFoundError(
                f"{self.folder} has no ward maps; build the warehouse or set its maps first"
            )
        return wards.ward_maps(self.maps.read())

    def set_ward_maps(self, maps: Sequence[wards.WardMap]) -> None:
        """Overwrite the stored ward maps. Existing fact rows keep their keys until `restate_wards` runs."""
        self.maps.replace(literal_rows(self.spark, maps, WARD_MAP_SCHEMA))

    def require_ward_maps(self, maps: Sequence[wards.WardMap]) -> None:
        """Store the ward maps if none exist, or raise if they differ from the stored ones."""
        if not self.maps.exists():
            self.set_ward_maps(maps)
        elif set(maps) != set(self.ward_maps()):
            raise ValueError(
                "The warehouse has other ward maps; change them with apply_ward_maps first"
            )

    def append_batch(
        self,
        batch: DataFrame,
        order: Sequence[str],
        load: Load,
        among: Column | None = None,
    ) -> None:
        """Idempotently append a batch with the declared columns to the raw table.

        Delivery IDs increase with `order`, so when two rows have the same change time, the one sorted last is newer.
        If `among` is set, IDs are ordered only within rows that share its value, which avoids sorting the rest.
        """
        if load in self.loads():
            self._require_stored(batch, load)
        else:
            with_ids = with_ascending_id(
                batch, order, "delivery_id", self._last_delivery_id(load), among
            )
            deliveries = with_ids.withColumn(
                "loaded_at", timestamp_ntz_lit(load.run_time)
            )
            self.raw.append(deliveries.select(*RAW_SCHEMA.names), load.label)

    def merge(self, deliveries: DataFrame, load: Load) -> None:
        """Merge raw deliveries into the dimension, history and fact tables.

        Shuffle and write volumes scale with the batch size. Existing tables are scanned only for the columns
        needed to find the affected rows.
        """
        if load.label in self.merged_loads.labels():
            return
        maps = self.ward_maps()
        with scratch_space(self.spark, "merge") as space:
            (batch_keys, changed_requests), lookups, _ = run_concurrently(
                self.spark,
                partial(self._superseding_requests, deliveries, space),
                partial(self._extend_dimensions, deliveries, maps, load),
                self._ensure_calendar,
            )
            fact_rows = build_fact(
                changed_requests, *lookups, maps, also=LINEAGE_COLUMNS
            )
            run_concurrently(
                self.spark,
                partial(self._snapshot_requests, batch_keys, changed_requests, load),
                partial(self._upsert_fact, fact_rows, load),
            )
        entry = literal_rows(
            self.spark,
            [(load.run_time, load.source)],
            "run_time timestamp_ntz, source string",
        )
        self.merged_loads.append(entry, load.label)

    def merge_pending(self) -> None:
        """Merge all raw loads not yet applied to the fact and history tables, oldest first."""
        merged_labels = set(self.merged_loads.labels())
        for load in self.loads():
            if load.label not in merged_labels:
                merge_load = partial(
                    self.merge, self.raw.read_labelled(load.label), load
                )
                run_concurrently(
                    self.spark, merge_load, partial(self.ledger.record, self.raw)
                )

    def restate_wards(self, load: Load) -> DataFrame:
        """Update the ward dimension and fact ward keys from the stored maps, and return the changed fact rows."""
        maps = self.ward_maps()
        history = self.ward_history.read()
        facts = self.fact.read()
        remapped = wards.with_ward_map(
            facts.withColumnRenamed("ward_map_key", "stored_key"), maps
        )
        changed_facts = remapped.filter(
            ~col("ward_map_key").eqNullSafe(col("stored_key"))
        ).select(*facts.columns)
        self.ward_history.upsert(
            wards.ward_history_corrections(history, maps, load.run_time), load.label
        )
        self.fact.upsert(changed_facts, load.label)
        return self.fact.read_labelled(load.label)

    def check_and_publish(self) -> bool:
        """Write the data quality report and publish the models. Return True if no error-level check failed."""
        passed, _ = run_concurrently(self.spark, self._check, self.publish)
        return passed

    def _definitions(self) -> dict[str, tuple[Table, Callable[[DataFrame], DataFrame]]]:
        def select_columns(*names: str) -> Callable[[DataFrame], DataFrame]:
            return lambda rows: rows.select(*names)

        return {
            "ward_map_versions": (self.maps, select_columns("*")),
            suite.STAGED: (self.raw, stage_in_plain_sql),
            "snp_dim_ward": (self.ward_history, select_columns("*")),
            "snp_service_requests": (self.request_history, select_columns("*")),
            suite.FACT: (
                self.fact,
                select_columns(*FACT_COLUMNS, self.fact.partitioning.name),
            ),
            SERVICE_TYPE.name: (self.service_types, select_columns("*")),
            LOCATION.name: (self.locations, select_columns("*")),
            "dim_ward": (self.ward_history, wards.ward_dimension),
            "dim_date": (self.calendar, select_columns("*")),
        }

    def _check(self) -> bool:
        check_raw = partial(self.ledger.raw_failures, self.raw)
        check_fact = partial(self.ledger.fact_failures, self.fact)
        raw_failures, fact_failures, star = run_concurrently(
            self.spark, check_raw, check_fact, self.star
        )
        self.quality_report.replace(
            suite.check_warehouse(self.raw.read(), star, raw_failures | fact_failures)
        )
        return not checks.has_errors(self.quality_report.read())

    def _require_stored(self, batch: DataFrame, load: Load) -> None:
        checksum_aggs = count("*"), F.sum(
            xxhash64(to_json(struct(*REQUEST_COLUMNS))).cast("decimal(38,0)")
        )
        if (
            batch.agg(*checksum_aggs).first()
            != self.raw.read_labelled(load.label).agg(*checksum_aggs).first()
        ):
            raise ValueError(
                f"The run at {load.run_time} has already stored other rows; use a later run time"
            )

    def _last_delivery_id(self, load: Load) -> int:
        if not self.raw.exists():
            return 0
        totals = self.ledger.totals(self.raw)
        if totals.loaded_at is not None and load.run_time <= totals.loaded_at:
            raise ValueError(
                f"The run time {load.run_time} is not after the last delivery's, {totals.loaded_at}"
            )
        return totals.delivery_id or 0

    def _superseding_requests(
        self, deliveries: DataFrame, space: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return the batch's request keys and the latest delivery per request, unless its fact row is newer.

        Only rows whose key may be duplicated in the batch or exist in the fact table are shuffled and materialized.
        """
        keyed = deliveries.withColumn("number", staged_value(REQUEST_KEY)).filter(
            present("number")
        )
        batch_keys = materialize(
            keyed.groupBy(col("number").alias(REQUEST_KEY)).count(), space
        )
        conflict_keys = batch_keys.filter(col("count") > 1).select(REQUEST_KEY)
        existing = None
        if self.fact.exists():
            stored = self.fact.read_matching(batch_keys, REQUEST_KEY)
            existing = materialize(
                stored.select(
                    REQUEST_KEY, recency_key().alias("known"), "first_loaded_at"
                ),
                space,
            )
            conflict_keys = conflict_keys.union(existing.select(REQUEST_KEY))
        conflict_rows, unique_rows = split_by_keys(
            keyed, conflict_keys.toDF("number"), ["number"], conflict_keys.count()
        )

        latest = current_requests(conflict_rows.drop("number"), _MERGED_COLUMNS)
        if existing is None:
            latest = latest.withColumn("first_loaded_at", col("loaded_at"))
        else:
            # Keep deliveries that tie with the stored row, so a retry sees the same rows as the previous attempt.
            latest = latest.join(existing, REQUEST_KEY, "left").filter(
                ~holds(recency_key() < col("known"))
            )
            latest = latest.drop("known").withColumn(
                "first_loaded_at", coalesce("first_loaded_at", "loaded_at")
            )
        inserts = stage(unique_rows.drop("number"), _MERGED_COLUMNS).withColumn(
            "first_loaded_at", col("loaded_at")
        )
        return batch_keys, inserts.unionByName(materialize(latest, space))

    def _extend_dimensions(
        self, deliveries: DataFrame, maps: Sequence[wards.WardMap], load: Load
    ) -> list[PlaceholderLookup]:
        """Insert new dimension members from the deliveries and return the service type and location key lookups."""
        values = dimension_values(deliveries)
        *lookups, _ = run_concurrently(
            self.spark,
            partial(SERVICE_TYPE.extend, self.service_types, values, load.label),
            partial(LOCATION.extend, self.locations, values, load.label),
            partial(self._snapshot_wards, values, maps, load),
        )
        return lookups

    def _upsert_fact(self, rows: DataFrame, load: Load) -> None:
        self.fact.upsert(rows, load.label)
        self.ledger.record_fact(self.fact)

    def _ensure_calendar(self) -> None:
        if not self.calendar.exists():
            self.calendar.replace(build_calendar(self.spark))

    def _snapshot_wards(
        self, deliveries: DataFrame, maps: Sequence[wards.WardMap], load: Load
    ) -> None:
        stored = self.ward_history.read_if_exists()
        incoming = wards.delivered_wards(deliveries)
        self.ward_history.upsert(
            wards.ward_history_changes(stored, incoming, maps), load.label
        )

    def _snapshot_requests(
        self, batch_keys: DataFrame, requests: DataFrame, load: Load
    ) -> None:
        stored = (
            self.request_history.read_matching(batch_keys, REQUEST_KEY)
            if self.request_history.exists()
            else None
        )
        self.request_history.upsert(
            lifecycle.lifecycle_changes(stored, requests, load.run_time), load.label
        )
