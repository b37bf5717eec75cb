"""Shared filters and route expressions for staged rows. Codes are compared exactly, untrimmed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.functions.cells import all_non_empty
from skytally.functions.rows import explode_rows
from skytally.schema import DEPARTURES, DESTINATION, ORIGIN, ROUTE_KEYS, SERVICE_KEYS

# The last normal year before traffic collapsed; recovery is measured against it.
BASE_YEAR = 2019


def has_route() -> Column:
    """Check that both airport codes are non-empty."""
    return all_non_empty(*ROUTE_KEYS)


def has_service() -> Column:
    """Check that the carrier code and both airport codes are non-empty."""
    return all_non_empty(*SERVICE_KEYS)


def has_distinct_endpoints() -> Column:
    """Check that both airport codes are non-empty and differ from each other."""
    return has_route() & (F.col(ORIGIN) != F.col(DESTINATION))


def has_departures() -> Column:
    """Check for at least one departure; through traffic has passengers but no departures."""
    return F.col(DEPARTURES) > 0


def undirected_airport_pair() -> Column:
    """Return the two airport codes as a sorted (`src`, `dst`) struct, ignoring direction."""
    return F.struct(
        F.least(*ROUTE_KEYS).alias("src"), F.greatest(*ROUTE_KEYS).alias("dst")
    )


def explode_endpoints() -> Column:
    """Explode each row into one row per endpoint `airport`, with `leaving` true for the origin."""
    return explode_rows(
        {"airport": ORIGIN, "leaving": "true"},
        {"airport": DESTINATION, "leaving": "false"},
    )
