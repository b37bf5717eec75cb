"""Estimate the network impact of a single carrier's exit, for all carriers at once.

To avoid a self-join between carriers, competitors' spare capacity is computed as the route's total
spare seats minus the carrier's own.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.cells import all_non_empty
from skytally.functions.measures import null_to_zero, total
from skytally.operators.aggregates import aggregate_by, with_group_totals
from skytally.operators.pinning import checkpoint_with_metrics
from skytally.plans.layers.staging import read_flights
from skytally.plans.scope import (
    explode_endpoints,
    has_distinct_endpoints,
    has_departures,
)
from skytally.schema import (
    CARRIER,
    PAID_PASSENGERS,
    PERIOD_KEYS,
    ROUTE_KEYS,
    SEATS,
    SERVICE_KEYS,
    YEAR,
)


def _count_exclusively_served(
    services: DataFrame, location_keys: Sequence[str], output_col: str
) -> DataFrame:
    """Count the routes or airports served exclusively by each carrier in each year."""
    carriers = aggregate_by(
        services, [YEAR, *location_keys], first=F.min(CARRIER), last=F.max(CARRIER)
    )
    exclusively_served = carriers.filter("first = last").withColumnRenamed(
        "first", CARRIER
    )
    return aggregate_by(
        exclusively_served, [YEAR, CARRIER], **{output_col: F.count("*")}
    )


def carrier_exit_impact(flights: DataFrame) -> DataFrame:
    """Compute the impact of each carrier's exit, per year.

    The result counts the passengers that competitors' spare seats on the same route and month could
    absorb, those left stranded, and the routes and airports that no other carrier serves. Null and
    negative values are treated as zero.
    """

    def sum_positive(column: str) -> Column:
        return total(column, F.col(column) > 0)

    operated_flights = flights.filter(
        has_departures() & has_distinct_endpoints() & all_non_empty(CARRIER)
    )
    spare_seats = F.greatest(
        sum_positive(SEATS) - sum_positive(PAID_PASSENGERS), F.lit(0)
    )
    services = checkpoint_with_metrics(
        aggregate_by(
            operated_flights,
            [*PERIOD_KEYS, *SERVICE_KEYS],
            paid=sum_positive(PAID_PASSENGERS),
            spare=spare_seats,
        )
    )
    absorbed = F.least("paid", F.col("route_spare") - F.col("spare"))
    impact = aggregate_by(
        with_group_totals(
            services, [*PERIOD_KEYS, *ROUTE_KEYS], route_spare=F.sum("spare")
        ).frame,
        [YEAR, CARRIER],
        paid_passengers=F.sum("paid"),
        absorbed_passengers=F.sum(absorbed),
        stranded_passengers=F.sum(F.col("paid") - absorbed),
    )
    carrier_airports = services.frame.select(YEAR, CARRIER, explode_endpoints())
    loss_metrics = {
        "routes_lost": (services.frame, ROUTE_KEYS),
        "airports_lost": (carrier_airports, ["airport"]),
    }
    for name, inputs in loss_metrics.items():
        impact = impact.join(
            _count_exclusively_served(*inputs, name), [YEAR, CARRIER], "left"
        )
    return impact.withColumns({name: null_to_zero(name) for name in loss_metrics})


def run_carrier_exit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the network impact of each carrier's exit."""
    return carrier_exit_impact(read_flights(spark, data_dir))
