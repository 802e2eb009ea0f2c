"""Text cleaning."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    nullif,
    octet_length,
    translate,
    trim,
    when,
)

from wardworks.functions.logic import any_of

# Unicode space separators (category Zs). Excludes tabs and line breaks.
SPACES = " \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u202f\u205f\u3000"


def _upper_single_char(letter: str) -> str:
    if letter == "ß":
        return "ẞ"
    return letter.title() if len(letter.title()) == 1 else letter


# Characters that `upper` expands to several, their single-character uppercase forms, and private-use placeholders.
_EXPANDING_CHARS = "".join(
    letter for letter in map(chr, range(0x10000)) if len(letter.upper()) > 1
)
_UPPERCASE_CHARS = "".join(map(_upper_single_char, _EXPANDING_CHARS))
_PLACEHOLDER_CHARS = "".join(
    chr(0x10FF00 + index) for index in range(len(_EXPANDING_CHARS))
)


def _is_ascii(text: Column) -> Column:
    # Nearly all values are ASCII, and plain `trim` and `upper` handle those several times faster.
    return length(text) == octet_length(text)


def trim_spaces(text: Column) -> Column:
    """Strip leading and trailing space separators, including no-break and em spaces."""
    return when(_is_ascii(text), trim(text)).otherwise(btrim(text, lit(SPACES)))


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only spaces; null for null input."""
    return trim_spaces(text) == ""


def blank_to_null(text: Column) -> Column:
    """Trim the text and convert empty strings to null."""
    return nullif(trim_spaces(text), lit(""))


def upper_preserving_length(text: Column) -> Column:
    """Uppercase the text without changing its length, so that 'Großdale' and 'Grossdale' remain distinct."""
    upper = F.upper(text)
    same_length_upper = translate(
        F.upper(translate(text, _EXPANDING_CHARS, _PLACEHOLDER_CHARS)),
        _PLACEHOLDER_CHARS,
        _UPPERCASE_CHARS,
    )
    return when(length(upper) == length(text), upper).otherwise(same_length_upper)


def clean_label(text: Column) -> Column:
    """Trim and uppercase a category label. Blank labels become '' and remain distinct from null."""
    return when(_is_ascii(text), F.upper(trim(text))).otherwise(
        btrim(upper_preserving_length(text), lit(SPACES))
    )


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any of the keywords, ignoring case."""
    lower = F.lower(text)
    return any_of(lower.contains(keyword.lower()) for keyword in keywords)


def composite_key(first: Column, *others: Column) -> Column:
    """Concatenate the columns with underscores; null if any of them is null."""
    parts = [first.cast("string")]
    for column in others:
        parts += [lit("_"), column.cast("string")]
    return concat(*parts)
