"""Monthly route and market marts. Null is a valid grouping key, and all-null sums stay null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.aggregates import roll_up, aggregate_by
from skytally.plans.layers.staging import read_flights
from skytally.plans.scope import has_route
from skytally.schema import (
    CARGO,
    CARRIER,
    CARRIER_COUNT,
    DEPARTURES,
    FREE_PASSENGERS,
    MARKET_MART_KEYS,
    PAID_PASSENGERS,
    ROUTE_MART_KEYS,
    TOTAL_DEPARTURES,
    TOTAL_FREE_PASSENGERS,
    TOTAL_PAID_PASSENGERS,
    TOTAL_PASSENGERS,
)
from skytally.sources.warehouse import Warehouse

ROUTE_MART = "routes_monthly"
MARKET_MART = "market_monthly"
MART_MEASURES = (DEPARTURES, PAID_PASSENGERS, FREE_PASSENGERS, CARGO, "ask", "rpk")

# The route mart's additive measures. Carrier count and load factor are non-additive.
ROUTE_TOTAL_COLUMNS = (
    TOTAL_DEPARTURES,
    TOTAL_PAID_PASSENGERS,
    TOTAL_FREE_PASSENGERS,
    TOTAL_PASSENGERS,
    "total_carga_paga_kg",
    "total_ask",
    "total_rpk",
)


def build_sum_aggregates(*measures: str) -> dict[str, Column]:
    """Build a sum aggregate for each staged measure, named `total_<measure>`."""
    return {f"total_{name}": F.sum(name) for name in measures}


def build_route_aggregates() -> dict[str, Column]:
    """Build the aggregates for `ROUTE_TOTAL_COLUMNS`.

    The passenger total is null if either the paid or the free passenger sum is null.
    """
    return {
        **build_sum_aggregates(DEPARTURES, PAID_PASSENGERS, FREE_PASSENGERS),
        TOTAL_PASSENGERS: F.sum(PAID_PASSENGERS) + F.sum(FREE_PASSENGERS),
        **build_sum_aggregates(CARGO, "ask", "rpk"),
    }


def build_market_aggregates() -> dict[str, Column]:
    """Build the aggregates for the market mart."""
    return build_sum_aggregates(DEPARTURES, PAID_PASSENGERS, "ask", "rpk")


def load_factor() -> Column:
    """Divide passenger-km by seat-km. The result is null without capacity and is not capped at 1."""
    return F.try_divide("total_rpk", "total_ask")


def routes_monthly(flights: DataFrame, split_by: Sequence[str] = ()) -> DataFrame:
    """Compute the carrier count, traffic and load factor per directed route and month."""
    measures = {CARRIER_COUNT: F.count_distinct(CARRIER), **build_route_aggregates()}
    routes = aggregate_by(
        flights.filter(has_route()), [*split_by, *ROUTE_MART_KEYS], **measures
    )
    return routes.withColumn("load_factor", load_factor())


def market_monthly(flights: DataFrame, split_by: Sequence[str] = ()) -> DataFrame:
    """Aggregate traffic by carrier, flight nature and month, including rows without airport codes."""
    return aggregate_by(
        flights, [*split_by, *MARKET_MART_KEYS], **build_market_aggregates()
    )


def roll_up_routes(routes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up the route mart to a coarser grain and recompute the load factor from the new totals.

    This sums the stored monthly totals, so a month with a null `total_passageiros` adds nothing to
    that column even though it still contributes to the paid passenger total.
    """
    return roll_up(routes, keys, ROUTE_TOTAL_COLUMNS).withColumn(
        "load_factor", load_factor()
    )


def read_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the route mart for the current delivery on the fly."""
    return routes_monthly(read_flights(spark, data_dir))


def run_routes_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the route mart: traffic and load factor per directed route and month."""
    return Warehouse.scratch(spark).publish(ROUTE_MART, read_routes(spark, data_dir))


def run_market_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the market mart: traffic per carrier, flight nature and month."""
    market = market_monthly(read_flights(spark, data_dir))
    return Warehouse.scratch(spark).publish(MARKET_MART, market)
