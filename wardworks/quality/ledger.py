"""Incrementally maintained results for checks whose cost would otherwise grow with the full history.

Each batch written to the raw table is parsed only once. Its row-level failure counts are added to the running
totals. For uniqueness checks, its request keys are looked up in a narrow table of previously delivered keys.
"""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, lit

from wardworks.models.staging import stage
from wardworks.operators.frames import scalar
from wardworks.operators.joins import join_sparse
from wardworks.operators.key_filter import split_by_keys
from wardworks.quality import suite
from wardworks.quality.checks import Check
from wardworks.schemas import REQUEST_KEY
from wardworks.storage.scratch import materialize, scratch_space
from wardworks.storage.tables import Table

_ROW_CHECKS = {"raw_key_missing": suite.RAW_KEY_PRESENT, **suite.ROW_RULES}
_KEY_CHECKS = {
    "raw_keys_repeated": suite.RAW_KEY_UNIQUE,
    "keys_repeated": suite.STAGED_KEY_UNIQUE,
}
_LATEST = ("delivery_id", "loaded_at")


class CheckLedger:
    """Per-batch check counts stored in the warehouse directory. They can be backfilled from its tables at any time."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._numbers = Table(spark, f"{base_dir}/delivered_numbers")
        self._raw_tallies = Table(spark, f"{base_dir}/raw_tallies")
        self._fact_tallies = Table(spark, f"{base_dir}/fact_tallies")

    def record(self, raw: Table) -> None:
        """Record check counts for new raw batches. A batch that overwrote the table resets the counts."""
        processed_labels = set(self._raw_tallies.labels())
        for index, (label, batch_dir) in enumerate(raw.folders_by_label().items()):
            if label not in processed_labels:
                self.record_write(raw.scan([batch_dir]), label, afresh=index == 0)

    def totals(self, raw: Table) -> Row:
        """Return the raw table's total failures per check, and its maximum `delivery_id` and `loaded_at`."""
        self.record(raw)
        sums = (
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in _ROW_CHECKS | _KEY_CHECKS
        )
        return (
            self._raw_tallies.read()
            .agg(*sums, *(F.max(name).alias(name) for name in _LATEST))
            .first()
        )

    def raw_failures(self, raw: Table) -> dict[Check, int]:
        """Return the failure count of every check on raw and staged deliveries."""
        totals = self.totals(raw)
        return {
            check: totals[name] for name, check in (_ROW_CHECKS | _KEY_CHECKS).items()
        }

    def record_fact(self, fact: Table) -> None:
        """Count duplicate keys per new batch. A batch replaces all rows for its keys, so duplicates never span batches."""
        for label in sorted(set(fact.labels()) - set(self._fact_tallies.labels())):
            duplicate_count = count(REQUEST_KEY) - count_distinct(REQUEST_KEY)
            self._fact_tallies.append(
                fact.read_labelled(label).agg(duplicate_count.alias("surplus")), label
            )

    def fact_failures(self, fact: Table) -> dict[Check, int]:
        """Return zero failures for fact key uniqueness if no batch had duplicates, otherwise `{}` (unknown)."""
        self.record_fact(fact)
        return (
            {}
            if scalar(self._fact_tallies.read(), F.sum("surplus"))
            else {suite.FACT_KEY_UNIQUE: 0}
        )

    def record_write(self, deliveries: DataFrame, label: str, afresh: bool) -> None:
        """Record the check counts for one batch of the raw table."""
        write = Table.replace if afresh else Table.append
        staged = stage(
            deliveries.withColumn("raw_number", col(REQUEST_KEY)), suite.CHECKED_COLUMNS
        )
        counts_by_key = staged.groupBy(
            coalesce(REQUEST_KEY, lit("")).alias("number"), "raw_number"
        ).agg(
            count("*").alias("deliveries"),
            count_if(col("raw_number").isNull()).alias("raw_key_missing"),
            *(
                count_if(rule.fails()).alias(name)
                for name, rule in suite.ROW_RULES.items()
            ),
            *(F.max(name).alias(name) for name in _LATEST),
        )
        write(self._numbers, counts_by_key, label)

        batch_keys = self._numbers.read_labelled(label)
        counts = batch_keys.select(
            "number",
            "raw_number",
            lit(0).alias("before"),
            col("deliveries").alias("after"),
        )
        batch_totals = batch_keys.agg(
            *(F.sum(name).alias(name) for name in _ROW_CHECKS),
            *(F.max(x).alias(x) for x in _LATEST),
        )
        with scratch_space(batch_keys.sparkSession, "ledger") as scratch_dir:
            if not afresh:
                previous_keys = self._numbers.scan(self._numbers.folders()[:-1]).select(
                    "number", "raw_number", "deliveries"
                )
                matched_keys = materialize(
                    join_sparse(
                        previous_keys,
                        batch_keys.select("number"),
                        ["number"],
                        "left_semi",
                    ),
                    scratch_dir,
                )
                counts = counts.union(
                    matched_keys.select(
                        "number", "raw_number", "deliveries", "deliveries"
                    )
                )
            write(
                self._raw_tallies,
                batch_totals.unionByName(
                    _count_new_duplicates(counts), allowMissingColumns=True
                ),
                label,
            )


def _count_new_duplicates(counts: DataFrame) -> DataFrame:
    """Count the raw and staged keys that are duplicated `after` a batch but were not `before` it."""
    sums = F.sum("before").alias("before"), F.sum("after").alias("after")
    is_new_duplicate = (col("before") <= 1) & (col("after") > 1)
    # Most keys are new, already normalized and delivered once. They cannot be duplicates, so they skip the shuffle.
    is_clean_singleton = (
        (col("before") == 0)
        & (col("after") == 1)
        & col("raw_number").eqNullSafe(col("number"))
    )
    candidate_keys = counts.filter(~is_clean_singleton).select("number")
    candidate_counts, _ = split_by_keys(
        counts, candidate_keys, ["number"], candidate_keys.count()
    )
    # A key has one row per raw variant and batch here, so a single shuffle by key serves both aggregations.
    return (
        candidate_counts.repartition("number")
        .groupBy("number", "raw_number")
        .agg(*sums)
        .groupBy("number")
        .agg(
            count_if(is_new_duplicate & col("raw_number").isNotNull()).alias(
                "spellings"
            ),
            *sums,
        )
        .agg(
            F.sum("spellings").alias("raw_keys_repeated"),
            count_if(is_new_duplicate & (col("number") != "")).alias("keys_repeated"),
        )
    )
