"""Column profiling and schema drift detection for source data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    bool_or,
    coalesce,
    col,
    concat_ws,
    explode,
    from_json,
    get,
    length,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    transform,
    when,
)

from wardworks.functions.numbers import sum_where
from wardworks.functions.text import trim_spaces
from wardworks.operators.frames import literal_rows
from wardworks.operators.joins import broadcast_if_small
from wardworks.schemas import REQUEST_COLUMNS
from wardworks.sources.json_records import STRING_CONTENT_PATTERN, parse_records
from wardworks.storage.scratch import checkpoint

JSON_KINDS = ("array", "boolean", "null", "number", "object", "string")


def profile_columns(
    df: DataFrame, columns: Sequence[str] = REQUEST_COLUMNS
) -> DataFrame:
    """Return null, blank and padded counts, exact cardinality, maximum length and mode per string column."""
    spark = df.sparkSession
    frequencies = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    placeholder_rows = literal_rows(
        spark,
        [(name, None, 0) for name in columns],
        "column_name string, value string, count long",
    )
    value = col("value")
    count = col("count")
    trimmed = trim_spaces(col("value"))
    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("minus_rows"), value))
    )
    return (
        frequencies.unionByName(placeholder_rows)
        .groupBy("column_name")
        .agg(
            sum_where(value.isNull(), "count").alias("null_rows"),
            sum_where(trimmed == "", "count").alias("blank_rows"),
            sum_where((trimmed != "") & (trimmed != value), "count").alias(
                "padded_rows"
            ),
            F.count(value).alias("distinct_values"),
            F.max(length(value)).cast("long").alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(-most_frequent["minus_rows"], lit(0)).alias("top_rows"),
        )
    )


def _json_kind(tagged: Column) -> Column:
    first_char = tagged.substr(1, 1)
    return (
        when(tagged.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def _count_record_schemas(records: DataFrame) -> DataFrame:
    """Count valid records by dataset, field names (`names`) and JSON types (`kinds`)."""
    # "12" and 12 are identical when parsed as strings, so prefix every string with 's', which starts no other value.
    tagged = regexp_replace("body", f'"({STRING_CONTENT_PATTERN})"', '"s$1"')
    return (
        parse_records(records, columns=())
        .filter("is_valid")
        .select(
            "dataset_name", from_json(tagged, "map<string,string>").alias("members")
        )
        .groupBy(
            "dataset_name",
            map_keys("members").alias("names"),
            transform(map_values("members"), _json_kind).alias("kinds"),
        )
        .agg(F.count("*").alias("records"))
    )


def schema_drift(
    records: DataFrame, declared_columns: Sequence[str] = REQUEST_COLUMNS
) -> DataFrame:
    """Return record counts and observed JSON types for each dataset's declared and discovered fields."""
    schema_counts = checkpoint(_count_record_schemas(records))
    dataset_counts = schema_counts.groupBy("dataset_name").agg(
        F.sum("records").alias("records")
    )
    last_position = size("names") - array_position(reverse("names"), col("name")).cast(
        "int"
    )
    observed_fields = schema_counts.select(
        "*", explode(array_distinct("names")).alias("name")
    ).select(
        "dataset_name",
        substr("name", lit(2)).alias("field_name"),
        get("kinds", last_position).alias("kind"),
        "records",
    )
    expected_fields = dataset_counts.select(
        "dataset_name", explode(lit(list(declared_columns))).alias("field_name")
    )
    json_type = col("kind")
    field_stats = (
        observed_fields.unionByName(expected_fields, allowMissingColumns=True)
        .groupBy("dataset_name", "field_name")
        .agg(
            sum_where(json_type.isNotNull(), "records").alias("present_records"),
            sum_where(json_type != "null", "records").alias("filled_records"),
            concat_ws(
                ",", *(when(bool_or(json_type == name), name) for name in JSON_KINDS)
            ).alias("json_kinds"),
        )
    )
    return field_stats.join(broadcast_if_small(dataset_counts), "dataset_name").select(
        "dataset_name",
        "field_name",
        col("field_name").isin(*declared_columns).alias("is_declared"),
        "records",
        "present_records",
        "filled_records",
        "json_kinds",
    )
