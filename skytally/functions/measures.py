"""Sums and ratios with explicit handling of null, NaN and infinite values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return false for infinite values and for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), F.col(value) if isinstance(value, str) else value)


def is_positive(*col_names: str) -> Column:
    """Return true where all the columns are finite and greater than zero."""
    return F.expr(
        " and ".join(f"`{name}` > 0 and `{name}` < double('inf')" for name in col_names)
    )


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum the values, optionally filtered by `where`, returning 0 instead of null if empty."""
    if where is not None:
        value = F.when(where, F.col(value) if isinstance(value, str) else value)
    return null_to_zero(F.sum(value))


def paired_ratio(numerator: str, denominator: str) -> Column:
    """Return the ratio of two sums, using only rows where both values are finite."""
    both_finite = is_finite(F.col(numerator).cast("double")) & is_finite(
        F.col(denominator).cast("double")
    )
    return F.try_divide(total(numerator, both_finite), total(denominator, both_finite))
