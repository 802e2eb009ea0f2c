"""Clean and cast raw deliveries, and deduplicate them to the latest record per request."""

from collections.abc import Callable, Collection, Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    col,
    count,
    format_string,
    max_by,
    struct,
    transform,
    when,
)

from wardworks.functions.dates import hours_between
from wardworks.functions.logic import holds, present
from wardworks.functions.parsing import PARSERS, is_unparsable
from wardworks.functions.text import blank_to_null, clean_label, trim_spaces
from wardworks.operators.dedup import latest_per_key
from wardworks.operators.frames import scalar
from wardworks.operators.joins import restrict_to_keys
from wardworks.schemas import REQUEST_COLUMNS, REQUEST_KEY, TYPED_COLUMNS

# Identifiers and district codes: trimmed, and null if blank.
CODE_COLUMNS = (
    "sr_number",
    "parent_sr_number",
    "legacy_sr_number",
    "zip_code",
    "electrical_district",
    "electricity_grid",
    "police_sector",
    "police_district",
    "police_beat",
    "precinct",
    "sanitation_division_days",
)

# Categories and address parts: trimmed and upper-cased.
LABEL_COLUMNS = (
    "sr_type",
    "sr_short_code",
    "status",
    "origin",
    "created_department",
    "owner_department",
    "street_number",
    "street_direction",
    "street_name",
    "street_type",
    "city",
    "state",
)

# Raw columns that are renamed during staging.
STAGED_NAMES = {
    "duplicate": "is_duplicate",
    "legacy_record": "is_legacy_record",
    "ward": "ward_id",
    "community_area": "community_area_id",
    "location": "location_raw",
}

STAGED_COLUMNS = tuple(STAGED_NAMES.get(name, name) for name in REQUEST_COLUMNS)

# Tie-breakers for deliveries with the same change time: the one loaded last takes precedence.
LOAD_ORDER = ("loaded_at", "delivery_id")

KEY_AND_TIMES = (REQUEST_KEY, "created_date", "last_modified_date", "closed_date")

# Whole-stage codegen fuses a wide staging projection into one method, too large for the JVM to compile. A lambda
# forces small methods instead, regardless of session config. Narrow queries prune the lambda along with this column.
_ONLY_IN_WIDE_ROWS = "state"

_CLEANERS: dict[str, Callable[[Column], Column]] = {
    **dict.fromkeys(CODE_COLUMNS, blank_to_null),
    **dict.fromkeys(LABEL_COLUMNS, clean_label),
    **{name: PARSERS[type_name] for name, type_name in TYPED_COLUMNS.items()},
    "street_address": trim_spaces,
    "location": lambda text: text,
}


@cache
def staged_value(raw_name: str) -> Column:
    """Return the staging expression for a raw column. Null booleans default to false."""
    value = _CLEANERS[raw_name](col(raw_name))
    return holds(value) if TYPED_COLUMNS.get(raw_name) == "boolean" else value


@cache
def _staged_column(raw_name: str) -> Column:
    value = staged_value(raw_name)
    if raw_name == _ONLY_IN_WIDE_ROWS:
        value = transform(array(value), lambda x: x)[0]
    return value.alias(STAGED_NAMES.get(raw_name, raw_name))


def _stage_columns(
    df: DataFrame, columns: Collection[str], untouched: Collection[str] = ()
) -> DataFrame:
    """Stage `columns` and pass `untouched` through. Columns outside the request schema come first, unchanged."""
    extra_columns = [name for name in df.columns if name not in REQUEST_COLUMNS]
    schema_columns = [
        raw_name if name in untouched else _staged_column(raw_name)
        for raw_name, name in zip(REQUEST_COLUMNS, STAGED_COLUMNS, strict=True)
        if name in columns or name in untouched
    ]
    return df.select(*extra_columns, *schema_columns)


@cache
def first_unparsable_column() -> Column:
    """Return the name of the first typed column that fails to parse in a raw row, or null if all parse."""
    return coalesce(
        *(
            when(is_unparsable(col(name), type_name), name)
            for name, type_name in TYPED_COLUMNS.items()
        )
    )


def stage(
    raw: DataFrame, columns: Collection[str] = STAGED_COLUMNS, strict: bool = False
) -> DataFrame:
    """Clean and cast the request schema's columns. Extra columns come first, unchanged.

    Unparsable values become null or, with `strict`, fail the job at execution time. Spark prunes unused
    columns anyway, but listing the required ones in `columns` also reduces planning time.
    """
    if strict:
        invalid_column = first_unparsable_column()
        error_message = format_string(
            "Unparsable %s in request %s", invalid_column, REQUEST_KEY
        )
        raw = raw.filter(assert_true(invalid_column.isNull(), error_message).isNull())
    return _stage_columns(raw, columns)


def stage_in_plain_sql(raw: DataFrame) -> DataFrame:
    """Return the same rows as `stage`, using only expressions that can be stored in a SQL view definition."""
    extra_columns = [name for name in raw.columns if name not in REQUEST_COLUMNS]
    name_pairs = zip(REQUEST_COLUMNS, STAGED_COLUMNS, strict=True)
    return raw.select(
        *extra_columns,
        *(staged_value(raw_name).alias(name) for raw_name, name in name_pairs)
    )


def change_time() -> Column:
    """Return a request's last modification time, falling back to its creation time."""
    return coalesce("last_modified_date", "created_date")


def recency_order(tie_breaks: Sequence[str] = LOAD_ORDER) -> list[Column]:
    """Return the sort keys that order a request's deliveries by recency, most significant first."""
    return [change_time(), *map(col, tie_breaks)]


def recency_key() -> Column:
    """Return `recency_order` as a struct, for comparing an incoming delivery with a stored one."""
    return struct(change_time().alias("changed_at"), *LOAD_ORDER)


def resolution_hours() -> Column:
    """Return clock hours from creation to closure: null while open, negative if the dates are reversed."""
    return hours_between(col("created_date"), col("closed_date"))


def current_requests(
    raw: DataFrame,
    columns: Collection[str] = STAGED_COLUMNS,
    tie_breaks: Sequence[str] = LOAD_ORDER,
) -> DataFrame:
    """Return the latest staged delivery for each request, dropping deliveries without a request number.

    The request number and its three timestamps are always included. The remaining `columns` are staged after
    the shuffle, so only deduplicated rows are processed.
    """
    deferred_columns = set(columns).difference(KEY_AND_TIMES)
    deliveries = _stage_columns(raw, KEY_AND_TIMES, untouched=deferred_columns).filter(
        present(REQUEST_KEY)
    )
    latest = latest_per_key(deliveries, [REQUEST_KEY], recency_order(tie_breaks))
    return _stage_columns(latest, deferred_columns, untouched=KEY_AND_TIMES)


def current_requests_with_counts(raw: DataFrame) -> DataFrame:
    """Return the same rows as `current_requests`, with a `deliveries` count for each request."""
    deferred_columns = set(STAGED_COLUMNS).difference(KEY_AND_TIMES)
    delivery = struct(*(name for name in raw.columns if name != REQUEST_KEY))
    latest = (
        _stage_columns(raw, KEY_AND_TIMES, untouched=deferred_columns)
        .filter(present(REQUEST_KEY))
        .groupBy(REQUEST_KEY)
        .agg(
            max_by(delivery, recency_key()).alias("newest"),
            count("*").alias("deliveries"),
        )
        .select(REQUEST_KEY, "newest.*", "deliveries")
    )
    staged = _stage_columns(latest, deferred_columns, untouched=KEY_AND_TIMES)
    return staged.select(*STAGED_COLUMNS, "delivery_id", "loaded_at", "deliveries")


def deliveries_for_batch_keys(raw: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the rows of `raw` whose cleaned request key also appears in the raw `batch`."""
    join_key = staged_value(REQUEST_KEY).alias("_request")
    return restrict_to_keys(
        raw.select("*", join_key), batch.select(join_key), ["_request"]
    ).drop("_request")


def last_load_time(deliveries: DataFrame) -> datetime | None:
    """Return the latest load timestamp, or None if there are no deliveries."""
    return scalar(deliveries, F.max("loaded_at"))
