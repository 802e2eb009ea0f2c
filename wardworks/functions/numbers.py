"""Ratios, rounding and sums."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator)


def round_scaled(value: Column, decimals: int, unit: int = 1) -> Column:
    """Express a double in multiples of `unit`, rounded half away from zero to `decimals` places.

    Rounds the binary value, whereas `F.round` uses its shortest decimal representation: 57 / 800 is just below
    0.07125 and gives 0.0712. Dividing by `unit` after scaling preserves exact ties, such as 3 / 24.
    """
    scale = float(10**decimals)
    return F.round(value * scale / unit) / scale


def sum_where(condition: Column, column: str) -> Column:
    """Sum a column over the rows that match the condition, returning 0 if none match."""
    return coalesce(F.sum(when(condition, col(column))), lit(0))
