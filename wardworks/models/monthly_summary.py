"""Incrementally maintained request summary by creation month and department."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, trunc, when

from wardworks.functions.logic import holds
from wardworks.models.staging import current_requests, recency_key, resolution_hours
from wardworks.operators.frames import union_all
from wardworks.schemas import CANCELED, COMPLETED, OPEN, REQUEST_KEY
from wardworks.storage.scratch import materialize
from wardworks.storage.tables import KeyedTable, Table

_GROUP_KEYS = ("month_start", "owner_department")


def _measures() -> dict[str, Column]:
    """Return the additive per-request measure expressions, keyed by column name."""
    status = col("status")
    return {
        "requests": lit(1),
        "open_requests": holds(status == OPEN),
        "completed_requests": holds(status == COMPLETED),
        "canceled_requests": holds(status == CANCELED),
        "duplicate_requests": col("is_duplicate"),
        "resolution_hours": coalesce(
            when(status == COMPLETED, resolution_hours()), lit(0)
        ),
    }


def _contributions(raw: DataFrame) -> DataFrame:
    contribution = struct(
        trunc(col("created_date").cast("date"), "month").alias("month_start"),
        "owner_department",
        *(value.cast("long").alias(name) for name, value in _measures().items()),
    )
    requests = current_requests(
        raw, ["owner_department", "status", "closed_date", "is_duplicate"]
    )
    return requests.select(
        REQUEST_KEY, recency_key().alias("as_of"), contribution.alias("share")
    )


class MonthlySummary:
    """A summary table maintained alongside a table of per-request contributions.

    When a request changes, its stored contribution is subtracted and the new one added.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._totals = Table(spark, f"{base_dir}/totals")
        self._contributions = KeyedTable(
            spark, f"{base_dir}/contributions", [REQUEST_KEY]
        )

    def read(self) -> DataFrame:
        """Return one row per month and department with at least one request."""
        return self._totals.read()

    def apply(self, raw: DataFrame, label: str) -> None:
        """Merge a batch of raw deliveries into the summary. Retry a failed batch with the same `label`."""
        changes = materialize(self._changes(raw))
        measures = list(_measures())
        union_inputs = [changes.select("share.*")]
        if "stored_share" in changes.columns:
            retractions = changes.filter(col("stored_share").isNotNull()).select(
                "stored_share.*"
            )
            union_inputs += [
                self.read(),
                retractions.withColumns({name: -col(name) for name in measures}),
            ]
        totals = (
            union_all(union_inputs)
            .groupBy(*_GROUP_KEYS)
            .agg(*(F.sum(name).alias(name) for name in measures))
        )
        # Write totals first: until the contributions are upserted, a retry computes the same changes.
        self._totals.replace(totals.filter(col("requests") > 0), label)
        self._contributions.upsert(changes.drop("stored_share"), label)

    def _changes(self, raw: DataFrame) -> DataFrame:
        incoming = _contributions(raw)
        if not self._contributions.exists():
            return incoming
        incoming = materialize(incoming)
        stored = self._contributions.read_matching(incoming, REQUEST_KEY)
        renamed = stored.withColumnsRenamed(
            {"as_of": "stored_as_of", "share": "stored_share"}
        )
        is_stale = holds(col("as_of") <= col("stored_as_of"))
        return (
            incoming.join(renamed, REQUEST_KEY, "left")
            .filter(~is_stale)
            .drop("stored_as_of")
        )
