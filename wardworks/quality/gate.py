"""Ingestion quality gate: raw data must be non-empty and have no null request keys."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from wardworks.functions.text import is_blank
from wardworks.schemas import REQUEST_KEY

OK = "ok"
EMPTY = "empty"
NULL_KEYS = "null_keys"

_COUNTS = ("row_count", "null_keys", "blank_keys")


class IngestionError(Exception):
    """The raw data failed validation and must not be loaded."""


class MissingTableError(IngestionError):
    """The raw table does not exist."""


class EmptyTableError(IngestionError):
    """The raw table has no rows."""


class NullKeyError(IngestionError):
    """Some raw rows have a null request key."""


def key_counts(raw: DataFrame, *group_cols: str) -> DataFrame:
    """Count rows, null request keys and blank request keys per group."""
    key = col(REQUEST_KEY)
    counts = (F.count("*"), count_if(key.isNull()), count_if(is_blank(key)))
    return raw.groupBy(*group_cols).agg(
        *(count.alias(name) for count, name in zip(counts, _COUNTS, strict=True))
    )


def outcome() -> Column:
    """Return the validation outcome for a row of `key_counts`. Blank keys pass."""
    return (
        when(col("row_count") == 0, EMPTY)
        .when(col("null_keys") > 0, NULL_KEYS)
        .otherwise(OK)
        .alias("outcome")
    )


def inspect(raw: DataFrame) -> Row:
    """Return the counts and `outcome` for the whole DataFrame."""
    return key_counts(raw).select("*", outcome()).first()


def require_loadable(raw: DataFrame | None) -> int:
    """Return the row count if the raw data is valid, otherwise raise the corresponding `IngestionError`."""
    if raw is None:
        raise MissingTableError("The raw table does not exist")
    result = inspect(raw)
    if result.outcome == EMPTY:
        raise EmptyTableError("The raw table has no rows")
    if result.outcome == NULL_KEYS:
        raise NullKeyError(
            f"{result.null_keys} of {result.row_count} raw rows lack {REQUEST_KEY}"
        )
    return result.row_count


def ingestion_report(raw: DataFrame) -> DataFrame:
    """Return the validation counts and outcome for each batch and for the whole table."""
    batch_counts = key_counts(raw, "loaded_at").withColumn("check_scope", lit("batch"))
    totals = (coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNTS)
    table_counts = batch_counts.agg(lit("table").alias("check_scope"), *totals)
    return batch_counts.unionByName(table_counts, allowMissingColumns=True).select(
        "check_scope", "loaded_at", *_COUNTS, outcome()
    )
