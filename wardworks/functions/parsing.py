"""Parse raw strings into typed values.

Spark's casts accept values that are invalid in a feed ('2024', 'NaN', '1d', time zone suffixes) and reject '12.0'
as an integer. Each parser therefore validates the format first. Blank or unparsable input returns null, regardless
of the session's ANSI mode and time zone.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    lpad,
    when,
)

from wardworks.functions.logic import holds
from wardworks.functions.text import SPACES, is_blank, trim_spaces

_ISO_TIMESTAMP = r"(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?)?"
_TWELVE_HOUR_TIMESTAMP = r"\d\d/\d\d/\d{4} (?:0[1-9]|1[0-2]):\d\d:\d\d [AP]M"
_DECIMAL = r"[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?"

# Fast path: common formats that a plain cast handles.
_PLAIN_INTEGER = r"^\d{1,9}\z"
_PLAIN_DECIMAL = r"^-?[\d.]{1,99}\z"

# Accepted boolean strings, in lowercase.
TRUE_STRINGS = ("true", "t", "yes", "y", "1")
FALSE_STRINGS = ("false", "f", "no", "n", "0")


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^\p{{Zs}}*+{pattern}\p{{Zs}}*+\z")


def _try_cast_trimmed(text: Column, data_type: str) -> Column:
    # Casts already ignore ASCII spaces, so only trim values that fail the first cast.
    return coalesce(
        text.try_cast(data_type), btrim(text, lit(SPACES)).try_cast(data_type)
    )


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO date with an optional time of day as `timestamp_ntz`."""
    return when(
        _matches_pattern(text, _ISO_TIMESTAMP), _try_cast_trimmed(text, "timestamp_ntz")
    )


def parse_double(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign and exponent."""
    number = _try_cast_trimmed(text, "double")
    is_finite_decimal = _matches_pattern(text, _DECIMAL) & (F.abs(number) < math.inf)
    return when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double")).when(
        is_finite_decimal, number
    )


def parse_int(text: Column) -> Column:
    """Parse a decimal number as a 32-bit integer, rounding half away from zero; null on overflow."""
    trimmed = btrim(text, lit(SPACES))
    # Check the magnitude first to avoid exact decimal arithmetic on extreme exponents.
    magnitude = F.abs(trimmed.try_cast("double"))
    rounded = when(magnitude < 0.1, 0).when(
        magnitude < 1e10, trimmed.try_cast("decimal(11,0)").try_cast("int")
    )
    return when(text.rlike(_PLAIN_INTEGER), text.try_cast("int")).when(
        _matches_pattern(text, _DECIMAL), rounded
    )


def parse_boolean(text: Column) -> Column:
    """Parse one of `TRUE_STRINGS` or `FALSE_STRINGS` as a boolean, ignoring case."""
    normalized = lower(trim_spaces(text))
    return when(normalized.isin(*FALSE_STRINGS), False).when(
        normalized.isin(*TRUE_STRINGS), True
    )


PARSERS = {
    "timestamp": parse_timestamp,
    "int": parse_int,
    "double": parse_double,
    "boolean": parse_boolean,
}


def is_unparsable(text: Column, type_name: str) -> Column:
    """Check whether the text fails to parse as the given type; false for null or blank text."""
    return PARSERS[type_name](text).isNull() & holds(~is_blank(text))


def twelve_hour_to_iso(text: Column) -> Column:
    """Respell '03/04/2025 05:05:09 PM' as '2025-03-04 17:05:09'; leave any other text as it is."""
    trimmed = btrim(text, lit(SPACES))
    month = trimmed.substr(1, 2)
    day = trimmed.substr(4, 2)
    year = trimmed.substr(7, 4)
    hour = trimmed.substr(12, 2).try_cast("int") % 12 + when(
        trimmed.endswith("PM"), 12
    ).otherwise(0)
    time_of_day = concat(lpad(hour.cast("string"), 2, "0"), trimmed.substr(14, 6))
    iso = concat_ws(" ", concat_ws("-", year, month, day), time_of_day)
    return when(_matches_pattern(text, _TWELVE_HOUR_TIMESTAMP), iso).otherwise(text)
