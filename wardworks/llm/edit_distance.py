"""Banded bit-parallel edit distance (Myers, 1999; Hyyrö, 2003) implemented with Spark built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    get,
    getbit,
    is_valid_utf8,
    least,
    lit,
    shiftright,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

# The band of 2 * max_edits + 1 diagonals, plus a carry bit, must fit in a signed 64-bit integer.
_MAX_SUPPORTED_EDITS = 30

_TRIM_STEPS = (1024, 512, 256, 128, 64, 32, 16, 8, 4)
_MAX_CONTINUATION_BYTES = 3


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once no matter how often the body or its lambdas reference it."""
    return transform(array(value), lambda bound: body(bound))[0]


def banded_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance in code points, or null if it exceeds `max_edits` or either string is null."""
    if not 0 <= max_edits <= _MAX_SUPPORTED_EDITS:
        raise ValueError(f"max_edits must be between 0 and {_MAX_SUPPORTED_EDITS}")
    stripped = strip_common_affixes(left, right)
    char_arrays = transform(
        stripped, lambda text: when(text == "", array()).otherwise(split(text, ""))
    )
    distance = let(
        char_arrays, lambda pair: _bit_parallel_distance(pair[0], pair[1], max_edits)
    )
    return when(F.abs(F.length(left) - F.length(right)) <= max_edits, distance)


def strip_common_affixes(left: Column, right: Column) -> Column:
    """Return an array of both strings with their common prefix and suffix removed. Preserves edit distance."""

    def strip_prefix(pair: Column) -> Column:
        prefix_length = _common_affix_length(pair, F.left)
        return let(
            prefix_length,
            lambda length: transform(pair, lambda text: substr(text, length + 1)),
        )

    def strip_suffix(pair: Column) -> Column:
        suffix_length = _common_affix_length(pair, F.right)
        return let(
            suffix_length,
            lambda length: transform(
                pair, lambda text: F.left(text, F.length(text) - length)
            ),
        )

    return let(let(array(left, right), strip_prefix), strip_suffix)


def with_affixes_trimmed(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Trim the common prefix and suffix from two string columns, to within 6 bytes and up to 2,044 bytes each.

    Preserves edit distance: multi-byte characters are never split, and invalid UTF-8 is not trimmed. Compares bytes
    because they allow random access. Unlike `strip_common_affixes`, this uses no lambdas, so it supports Spark codegen.
    """
    affix_len = col("_shared")
    columns = (left, right)
    is_valid = is_valid_utf8(left) & is_valid_utf8(right)
    pairs = pairs.withColumns(
        {"_is_valid": is_valid} | {name: col(name).cast("binary") for name in columns}
    )
    for is_prefix in (True, False):
        pairs = pairs.withColumn("_shared", lit(0))
        for size in (affix_len + step for step in _TRIM_STEPS):
            lhs, rhs = (
                substring(name, 1 if is_prefix else -size, size) for name in columns
            )
            pairs = pairs.withColumn(
                "_shared",
                when(col("_is_valid") & (lhs == rhs), size).otherwise(affix_len),
            )
        boundary_byte = substring(left, affix_len + 1 if is_prefix else -affix_len, 1)
        splits_character = (affix_len > 0) & boundary_byte.between(
            lit(b"\x80"), lit(b"\xbf")
        )
        for _ in range(_MAX_CONTINUATION_BYTES):
            pairs = pairs.withColumn(
                "_shared", when(splits_character, affix_len - 1).otherwise(affix_len)
            )
        start = affix_len + 1 if is_prefix else 1
        pairs = pairs.withColumns(
            {
                name: substring(name, start, F.length(name) - affix_len)
                for name in columns
            }
        )
    return pairs.withColumns({name: col(name).cast("string") for name in columns}).drop(
        "_shared", "_is_valid"
    )


def _common_affix_length(
    pair: Column, affix: Callable[[Column, Column], Column]
) -> Column:
    """Binary search for the common prefix or suffix length. These characters do not affect edit distance."""
    min_length = least(F.length(pair[0]), F.length(pair[1]))
    steps = let(
        min_length,
        lambda cap: F.filter(
            lit([1 << bit for bit in range(30, -1, -1)]), lambda n: n <= cap
        ),
    )

    def extend_match(size: Column, step: Column) -> Column:
        return when(
            affix(pair[0], size + step) == affix(pair[1], size + step), size + step
        ).otherwise(size)

    return aggregate(steps, lit(0), extend_match)


def _bit_parallel_distance(pattern: Column, text: Column, max_edits: int) -> Column:
    """Compute edit distance over a diagonal band of the edit matrix, one column per character of `text`.

    In column j, bit t represents pattern row j - max_edits + t. The vertical delta vectors `vp` and `vn` (the `rises`
    and `falls` fields) mark rows whose value is one above or below the previous row. `distance` tracks the diagonal
    that ends in the last cell of the matrix. It never decreases, so updates stop once it exceeds `max_edits`.
    """
    width = 2 * max_edits + 1
    band_mask = lit((1 << width) - 1).cast("long")
    above_first_row = lit((1 << max_edits) - 1).cast("long")
    length_diff = F.size(pattern) - F.size(text)

    def make_state(column: Column, vp: Column, vn: Column, distance: Column) -> Column:
        return struct(
            column.alias("column"),
            vp.alias("rises"),
            vn.alias("falls"),
            distance.alias("distance"),
        )

    def bitwise_nor(left: Column, right: Column) -> Column:
        return left.bitwiseOR(right).bitwiseXOR(band_mask)

    def advance(state: Column, character: Column) -> Column:
        vp, vn = state["rises"], state["falls"]

        def diagonal_zero_mask(matches: Column) -> Column:
            carry_bits = (matches.bitwiseAND(vp) + vp).bitwiseXOR(vp)
            return carry_bits.bitwiseOR(matches).bitwiseOR(vn).bitwiseAND(band_mask)

        def next_state(d0: Column) -> Column:
            hp = vn.bitwiseOR(bitwise_nor(d0, vp))
            d0_shifted = shiftright(d0, 1)
            return make_state(
                state["column"] + 1,
                d0.bitwiseAND(vp).bitwiseOR(bitwise_nor(d0_shifted, hp)),
                d0_shifted.bitwiseAND(hp),
                state["distance"] + 1 - getbit(d0, length_diff + max_edits),
            )

        band_chars = [
            get(pattern, state["column"] + (bit - max_edits)) for bit in range(width)
        ]
        match_bits = (
            when(char == character, 1 << bit).otherwise(0)
            for bit, char in enumerate(band_chars)
        )
        updated = let(
            let(sum(match_bits, lit(0).cast("long")), diagonal_zero_mask), next_state
        )
        return when(state["distance"] > max_edits, state).otherwise(updated)

    initial = make_state(
        lit(0),
        band_mask.bitwiseXOR(above_first_row),
        above_first_row,
        F.abs(length_diff),
    )
    return aggregate(
        text,
        initial,
        advance,
        lambda final: when(final["distance"] <= max_edits, final["distance"]),
    )
