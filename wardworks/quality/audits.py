"""Audit queries that break down the counts in the quality report and in each load."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
    year,
)

from wardworks.functions.dates import timestamp_ntz_lit, hours_between
from wardworks.functions.logic import holds, present
from wardworks.functions.numbers import sum_where
from wardworks.functions.parsing import is_unparsable
from wardworks.models.dimensions import LOCATION, SERVICE_TYPE, Dimension
from wardworks.models.staging import (
    KEY_AND_TIMES,
    change_time,
    current_requests,
    first_unparsable_column,
    stage,
    staged_value,
)
from wardworks.models.wards import WardMap
from wardworks.operators.frames import run_concurrently, union_all
from wardworks.operators.joins import PlaceholderLookup, join_null_safe, join_sparse
from wardworks.operators.percentiles import exact_percentiles
from wardworks.schemas import REQUEST_COLUMNS, REQUEST_KEY, TYPED_COLUMNS
from wardworks.storage.scratch import materialize


def duplicate_requests(raw: DataFrame) -> DataFrame:
    """Return the requests delivered more than once. A `distinct_contents` of 1 indicates exact duplicates."""
    # Shuffle a hash instead of 39 string columns. JSON distinguishes null from '' and preserves column boundaries.
    content_hash = unhex(sha2(to_json(array(*REQUEST_COLUMNS)), 256))
    keyed = raw.select(
        staged_value(REQUEST_KEY).alias(REQUEST_KEY),
        "loaded_at",
        content_hash.alias("content"),
    )
    # Aggregate separately: two distinct counts in one aggregation would triple the rows in each task.
    duplicates = materialize(
        keyed.filter(present(REQUEST_KEY))
        .groupBy(REQUEST_KEY, "loaded_at")
        .count()
        .groupBy(REQUEST_KEY)
        .agg(
            coalesce(F.sum("count"), lit(0)).alias("deliveries"),
            count("loaded_at").alias("batches"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .filter(col("deliveries") > 1)
    )
    duplicate_rows = join_sparse(
        keyed, duplicates.select(REQUEST_KEY), [REQUEST_KEY], "left_semi"
    )
    hash_counts = duplicate_rows.groupBy(REQUEST_KEY).agg(
        count_distinct("content").alias("distinct_contents")
    )
    return duplicates.join(hash_counts, REQUEST_KEY).select(
        REQUEST_KEY,
        "deliveries",
        "batches",
        "distinct_contents",
        "first_loaded_at",
        "last_loaded_at",
    )


def unparsable_deliveries(raw: DataFrame) -> DataFrame:
    """Return the raw rows that would fail strict staging."""
    return raw.filter(first_unparsable_column().isNotNull())


def unparsable_values(raw: DataFrame) -> DataFrame:
    """Return one row per delivery and typed column whose raw value cannot be parsed."""
    failures = (
        when(
            is_unparsable(col(name), type_name),
            struct(
                lit(name).alias("column_name"),
                lit(type_name).alias("expected_type"),
                col(name).alias("raw_value"),
            ),
        )
        for name, type_name in TYPED_COLUMNS.items()
    )
    exploded = raw.select(
        "delivery_id",
        inline(array(*failures)),
        staged_value(REQUEST_KEY).alias(REQUEST_KEY),
    )
    return exploded.filter(present("column_name"))


def load_audit(raw: DataFrame) -> DataFrame:
    """Classify deliveries against earlier loads and count each outcome per load."""
    per_request = (
        stage(raw, KEY_AND_TIMES)
        .groupBy(REQUEST_KEY, "loaded_at")
        .agg(count("*").alias("copies"), F.max(change_time()).alias("changed"))
    )
    prior_loads = (
        Window.partitionBy(REQUEST_KEY)
        .orderBy("loaded_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    changed_at = col("changed")
    prior_changed_at = F.max("changed").over(prior_loads)
    outcome = (
        when(~present(REQUEST_KEY), "keyless")
        .when(count("*").over(prior_loads) == 0, "inserted")
        .when(changed_at.eqNullSafe(prior_changed_at), "same_time")
        .when(prior_changed_at.isNull() | (changed_at > prior_changed_at), "newer")
        .otherwise("older")
    )
    has_null_key = col("fate") == "keyless"
    delivery_count = col("copies")
    return (
        per_request.withColumn("fate", outcome)
        .groupBy("loaded_at")
        .agg(
            F.sum(delivery_count).alias("deliveries"),
            sum_where(has_null_key, "copies").alias("keyless"),
            *(
                count_if(col("fate") == name).alias(name)
                for name in ("inserted", "newer", "same_time", "older")
            ),
            F.sum(when(has_null_key, 0).otherwise(delivery_count - 1)).alias(
                "extra_in_batch"
            ),
        )
    )


def load_freshness(raw: DataFrame) -> DataFrame:
    """Return the number of changes first seen in each load and their ingestion lag in wall-clock hours."""
    first_deliveries = (
        stage(raw, KEY_AND_TIMES)
        .filter(present(REQUEST_KEY))
        .groupBy(REQUEST_KEY, change_time().alias("changed"))
        .agg(F.min("loaded_at").alias("loaded_at"))
        .withColumn("hours", hours_between(col("changed"), col("loaded_at")))
    )
    percentiles = {"p50_hours": 0.5, "p90_hours": 0.9}
    return exact_percentiles(
        first_deliveries, ["loaded_at"], "hours", percentiles
    ).select(
        "loaded_at",
        col("count").alias("changes"),
        *percentiles,
        col("max").alias("max_hours"),
    )


def map_coverage(requests: DataFrame, maps: Sequence[WardMap]) -> DataFrame:
    """Count requests by creation year and ward map coverage: one match, several, or the reason for none."""
    created = col("created_date")
    match_count = size(
        array_remove(
            array(lit(False), *(ward_map.holds(created) for ward_map in maps)), False
        )
    )
    first_map_start = timestamp_ntz_lit(
        min((ward_map.effective_from for ward_map in maps), default=None)
    )
    coverage = (
        when(created.isNull(), "no_date")
        .when(~present("ward_id"), "no_ward")
        .when(match_count == 1, "mapped")
        .when(match_count > 1, "overlap")
        .when(holds(created >= first_map_start), "gap")
        .otherwise("before_first_map")
    )
    return requests.groupBy(
        year(created).alias("created_year"), coverage.alias("coverage")
    ).agg(
        count("*").alias("requests"),
        F.min(created).alias("first_created"),
        F.max(created).alias("last_created"),
    )


def key_drift(old_raw: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the dimension members whose surrogate key differs between builds from `old_raw` and `raw`.

    `stored_facts` counts the existing fact rows that would reference the wrong member if keys were reassigned.
    """
    dimensions = (LOCATION, SERVICE_TYPE)
    mappings = run_concurrently(
        raw.sparkSession,
        *(partial(_key_mapping, dim, old_raw, raw) for dim in dimensions),
    )
    facts = current_requests(
        old_raw, [name for dimension in dimensions for name in dimension.matched_on]
    )
    key_pairs = []
    for dimension, (mapping, old_lookup) in zip(dimensions, mappings, strict=True):
        facts = old_lookup.add_to(facts).withColumnRenamed(
            dimension.key, dimension.name
        )
        key_pairs.append(
            mapping.select(
                lit(dimension.name).alias("dimension_name"),
                col(dimension.key).alias("old_key"),
                "new_key",
            )
        )
    join_keys = ["dimension_name", "old_key"]
    fact_counts = (
        facts.unpivot([], [dim.name for dim in dimensions], *join_keys)
        .groupBy(*join_keys)
        .count()
    )
    return (
        union_all(key_pairs)
        .filter(col("old_key") != col("new_key"))
        .join(fact_counts, join_keys, "left")
        .select(*join_keys, "new_key", coalesce("count", lit(0)).alias("stored_facts"))
    )


def _key_mapping(
    dimension: Dimension, old_raw: DataFrame, raw: DataFrame
) -> tuple[DataFrame, PlaceholderLookup]:
    """Return the old dimension members with their `new_key`, and a lookup of their old keys."""
    old, new = run_concurrently(
        raw.sparkSession, *(partial(dimension.new_members, df) for df in (old_raw, raw))
    )
    new_keys = new.withColumnRenamed(dimension.key, "new_key")
    return join_null_safe(old, new_keys, dimension.attributes), dimension.key_lookup(
        old
    )
