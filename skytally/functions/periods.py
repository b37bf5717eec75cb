"""Calendar months as consecutive integers, so that runs and gaps can span year boundaries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.schema import MONTH, YEAR

FIRST_YEAR = 2000
LAST_YEAR = 2099


def is_valid_month() -> Column:
    """Return true for months 1 to 12. Staging does not filter out values such as 0 and 13."""
    return F.col(MONTH).isin(*range(1, 13))


def is_valid_period() -> Column:
    """Return true for valid months in this century, capping any monthly series at 1,200 rows."""
    # When the predicate is pushed down below staging, IN casts the string once; a range check
    # would cast it twice.
    return (
        F.expr(f"{YEAR} in {tuple(range(FIRST_YEAR, LAST_YEAR + 1))}")
        & is_valid_month()
    )


def month_number() -> Column:
    """Return the row's period as the number of months since January of year 0."""
    return F.expr(f"{YEAR} * 12 + {MONTH} - 1")


def year_of(month_index: Column) -> Column:
    """Return the year of a `month_number`."""
    return F.floor(month_index / 12)


def month_of(month_index: Column) -> Column:
    """Return the calendar month (1 to 12) of a `month_number`."""
    return month_index % 12 + 1


def month_start_date(month_index: Column) -> Column:
    """Return the start date of a `month_number`."""
    return F.make_date(year_of(month_index), month_of(month_index), F.lit(1))


def next_year() -> Column:
    """Return the row's year plus one, or null if an invalid year would overflow."""
    return F.try_add(F.col(YEAR), F.lit(1))
