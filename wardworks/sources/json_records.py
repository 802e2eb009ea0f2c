"""Parse the API's JSON records into rows of the raw schema.

Parsing uses Spark's JSON parser. The text is preprocessed to work around two behaviors that would make the raw
table differ from the source: the parser ignores any trailing content after the first value, and it
normalizes numbers (`41.650` becomes `41.65`).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    lit,
    octet_length,
    regexp_replace,
    substring,
    to_json,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from wardworks.operators.frames import with_column_once
from wardworks.schemas import REQUEST_COLUMNS

# Unicode noncharacters are reserved for internal use and never occur in interchanged text.
_NUMBER_MARKER = "\ufdd0"
_END_SENTINEL_FIELD = "\ufdd1"
_CORRUPT_RECORD_FIELD = "\ufdd2"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD,
}

# The patterns never backtrack, so they run in linear time and constant stack space on values of any length. Safe
# tokens are strings, punctuation and integers; an inexact number has a fraction or an exponent, or is -0.
STRING_CONTENT_PATTERN = r'(?>[^"\\]*)(?:\\.(?>[^"\\]*))*+'
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_SAFE_TOKENS_PATTERN = (
    rf'(?:"{STRING_CONTENT_PATTERN}"|(?>[^"\d-]+)|(?!-0)-?\d++(?![.eE]))*+'
)
_INEXACT_NUMBER_PATTERN = (
    r"(?:-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)|-0)(?=\s*+[,}\]])"
)
_NO_INEXACT_NUMBER_PATTERN = rf"^{_SAFE_TOKENS_PATTERN}\z"
_UP_TO_INEXACT_NUMBER_PATTERN = (
    rf"\G({_SAFE_TOKENS_PATTERN})({_INEXACT_NUMBER_PATTERN})"
)
_MARKED_NUMBER_PATTERN = (
    rf'(?:\\")?{_NUMBER_MARKER}([-+.\deE]++){_NUMBER_MARKER}(?:\\")?'
)


def _append_end_sentinel(body: Column) -> Column:
    """Insert a sentinel field before the final brace. The parser reaches it only if that brace closes the object."""
    sentinel_suffix = f'"{_END_SENTINEL_FIELD}":true}}'
    before_brace = substring(body.cast("binary"), 1, octet_length(body) - 1).cast(
        "string"
    )
    return (
        when(
            body.startswith('{"') & body.endswith("}"),
            concat(before_brace, lit(f",{sentinel_suffix}")),
        )
        .when(
            body.rlike(
                rf"^{_WHITESPACE_PATTERN}\{{{_WHITESPACE_PATTERN}\}}{_WHITESPACE_PATTERN}\z"
            ),
            f"{{{sentinel_suffix}",
        )
        .when(
            body.rlike(rf"^{_WHITESPACE_PATTERN}\{{"),
            regexp_replace(body, rf"\}}{_WHITESPACE_PATTERN}\z", f",{sentinel_suffix}"),
        )
    )


def _members(text: Column, schema: StructType) -> Column:
    """Parse JSON text into a struct. Numbers that Spark would normalize pass through the parser as marked strings."""
    marked_json = regexp_replace(
        text, _UP_TO_INEXACT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"'
    )
    unmarked_json = regexp_replace(
        to_json(from_json(marked_json, schema, _STRICT_JSON_OPTIONS)),
        _MARKED_NUMBER_PATTERN,
        "$1",
    )
    direct_parse = from_json(text, schema, _STRICT_JSON_OPTIONS)
    return when(text.rlike(_NO_INEXACT_NUMBER_PATTERN), direct_parse).otherwise(
        from_json(unmarked_json, schema)
    )


def parse_records(
    records_df: DataFrame, columns: Sequence[str] = REQUEST_COLUMNS
) -> DataFrame:
    """Parse the JSON in `body`, adding the declared columns and an `is_valid` flag.

    A body is valid if it is exactly one strictly well-formed JSON object; otherwise all declared columns are null.
    Strings are unescaped, other values keep their JSON text, and duplicate keys resolve to the last value.
    """
    schema = StructType(
        [
            StructField(name, StringType())
            for name in (*columns, _END_SENTINEL_FIELD, _CORRUPT_RECORD_FIELD)
        ]
    )
    fields = col("_members")
    is_valid = (
        fields[_END_SENTINEL_FIELD].isNotNull() & fields[_CORRUPT_RECORD_FIELD].isNull()
    )
    preprocessed_df = records_df.withColumn("_text", _append_end_sentinel(col("body")))
    parsed_df = preprocessed_df.withColumn("_members", _members(col("_text"), schema))
    return with_column_once(parsed_df, "_members", when(is_valid, fields)).select(
        *records_df.columns,
        fields.isNotNull().alias("is_valid"),
        *(f"_members.{name}" for name in columns),
    )


def valid_records(
    records_df: DataFrame, columns: Sequence[str] = REQUEST_COLUMNS
) -> DataFrame:
    """Return the records with a valid `body`, replacing it with the declared columns."""
    return (
        parse_records(records_df, columns).filter("is_valid").drop("body", "is_valid")
    )
