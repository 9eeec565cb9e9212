"""Integer arithmetic helpers for statistics that default to 0 on empty input."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty input."""
    return null_to_zero(F.sum(value))


def safe_int_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact integer quotient of non-negative numbers, or 0 when the divisor is 0."""
    return F.when(divisor > 0, F.call_function("div", dividend, divisor)).otherwise(0)


def checksum(*columns: str) -> Column:
    """Aggregate the given columns into a checksum string that is independent of row order."""
    return F.concat_ws(
        ":", F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(28)"))
    )
