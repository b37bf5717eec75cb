"""Safe casts for raw string columns. Invalid values become null instead of failing the job.

Staging casts dozens of columns at once, so the casts are also available as SQL strings. Spark
builds a wide projection several times faster from SQL than from `Column` calls.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = (
    *range(0x0009, 0x000E),
    0x0020,
    0x0085,
    0x00A0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))

# Spark's casts alone would also accept control characters as padding, '7d' and '0x1p3'. The
# digits-only alternative comes first as a fast path, since it matches nearly every value.
_INTEGER_PATTERN = r"^(?:\d+|\s*[+-]?\d+\s*)\z"
_DECIMAL_PATTERN = r"(?:\d+(?:\.\d*)?|\.\d+)(?:e[+-]?\d+)?"
_DOUBLE_PATTERN = (
    rf"(?i)^(?:\d+|\s*(?:[+-]?(?:{_DECIMAL_PATTERN}|inf(?:inity)?)|nan)\s*)\z"
)
_DECIMAL_COMMA_PATTERN = r"^\s*[+-]?\d+,\d+\s*\z"


def integer_sql(col_name: str) -> str:
    """Return the SQL expression for `to_integer`."""
    return f"try_cast(if(`{col_name}` rlike r'{_INTEGER_PATTERN}', `{col_name}`, null) as bigint)"


def double_sql(col_name: str) -> str:
    """Return the SQL expression for `to_double`."""
    return f"try_cast(if(`{col_name}` rlike r'{_DOUBLE_PATTERN}', `{col_name}`, null) as double)"


def blank_to_null_sql(col_name: str) -> str:
    """Return the SQL expression for `blank_to_null`."""
    return f"nullif(btrim(`{col_name}`, '{WHITESPACE}'), '')"


def to_integer(col_name: str) -> Column:
    """Parse optionally signed ASCII digits as a bigint, ignoring padding; null on failure."""
    return F.expr(integer_sql(col_name))


def to_double(col_name: str) -> Column:
    """Parse a decimal number, NaN or infinity, ignoring padding; null if invalid, e.g. '1,5'."""
    return F.expr(double_sql(col_name))


def parse_decimal_comma(col_name: str) -> Column:
    """Parse a decimal-comma value such as '1,5', which `to_double` rejects; null otherwise."""
    normalized = F.when(
        F.col(col_name).rlike(_DECIMAL_COMMA_PATTERN),
        F.replace(col_name, F.lit(","), F.lit(".")),
    )
    return normalized.try_cast("double")


def blank_to_null(col_name: str) -> Column:
    """Trim Unicode whitespace and return null if the result is empty."""
    return F.expr(blank_to_null_sql(col_name))


def all_non_empty(*col_names: str) -> Column:
    """Return true where no column is null or empty. A single space counts as non-empty."""
    return F.expr(
        " and ".join(f"`{name}` is not null and `{name}` != ''" for name in col_names)
    )
