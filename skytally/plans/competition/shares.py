"""Market share, route concentration and carrier network overlap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.cells import all_non_empty
from skytally.functions.measures import finite, total
from skytally.operators.aggregates import aggregate_by, with_group_totals
from skytally.operators.pinning import checkpoint_with_metrics
from skytally.operators.ranking import with_rank
from skytally.operators.similarity import find_most_similar_sets
from skytally.plans.layers.staging import read_flights
from skytally.plans.scope import (
    undirected_airport_pair,
    has_route,
    has_service,
    has_distinct_endpoints,
    has_departures,
)
from skytally.schema import (
    CARRIER,
    MONTH,
    FLIGHT_NATURE,
    PAID_PASSENGERS,
    PERIOD_KEYS,
    ROUTE_YEAR_KEYS,
    YEAR,
)

MARKET_KEYS = (*PERIOD_KEYS, FLIGHT_NATURE)


def compute_carrier_market_share(flights: DataFrame) -> DataFrame:
    """Compute each carrier code's rank and shares per monthly domestic or international market."""
    carrier_totals = aggregate_by(
        flights,
        [*MARKET_KEYS, CARRIER],
        paid_passengers=total(PAID_PASSENGERS),
        total_rpk=total(finite("rpk")),
    )
    ranked = with_rank(
        checkpoint_with_metrics(carrier_totals),
        MARKET_KEYS,
        "paid_passengers",
        "market_rank",
    )
    with_market_totals = with_group_totals(
        ranked, MARKET_KEYS, paid=F.sum("paid_passengers"), rpk=F.sum("total_rpk")
    )
    return with_market_totals.frame.select(
        *carrier_totals.columns,
        F.try_divide("paid_passengers", "paid").alias("passenger_share"),
        F.try_divide("total_rpk", "rpk").alias("rpk_share"),
        "market_rank",
    )


def route_concentration(flights: DataFrame) -> DataFrame:
    """Compute the carrier count, Herfindahl-Hirschman index (HHI) and leader per route and year.

    Only carriers with paid passengers are included.
    """
    carrier_totals = aggregate_by(
        flights.filter(has_service()),
        [*ROUTE_YEAR_KEYS, CARRIER],
        paid=F.sum(PAID_PASSENGERS),
    )
    return aggregate_by(
        carrier_totals.filter("paid > 0"),
        ROUTE_YEAR_KEYS,
        carriers=F.count("*"),
        paid_passengers=F.sum("paid"),
        concentration=F.sum(F.col("paid") ** 2) / F.sum("paid") ** 2,
        leader=F.min_by(CARRIER, F.struct(-F.col("paid"), CARRIER)),
        leader_share=F.max("paid") / F.sum("paid"),
    )


def count_annual_route_carriers(flights: DataFrame) -> DataFrame:
    """Count distinct carriers per route and year, with the peak and sum of the monthly counts."""
    carrier_counts = (
        flights.filter(has_route())
        .groupingSets(
            [[*ROUTE_YEAR_KEYS, MONTH], list(ROUTE_YEAR_KEYS)], *ROUTE_YEAR_KEYS, MONTH
        )
        .agg(F.count_distinct(CARRIER).alias("counted"))
    )
    monthly_count = F.when(F.isnotnull(MONTH), F.col("counted"))
    return aggregate_by(
        carrier_counts,
        ROUTE_YEAR_KEYS,
        carriers=total("counted", F.isnull(MONTH)),
        months=F.count(MONTH),
        peak_carriers=F.max(monthly_count),
        carrier_months=F.sum(monthly_count),
    )


def compute_carrier_network_overlap(
    flights: DataFrame, num_competitors: int = 5
) -> DataFrame:
    """Find each carrier's closest competitors per year by Jaccard similarity of airport pairs."""
    operated_flights = flights.filter(
        all_non_empty(CARRIER) & has_distinct_endpoints() & has_departures()
    )
    networks = operated_flights.select(
        YEAR, F.col(CARRIER).alias("owner"), undirected_airport_pair().alias("item")
    )
    top_matches = find_most_similar_sets(networks, [YEAR], num_competitors)
    return top_matches.withColumnsRenamed({"owner": CARRIER, "shared": "shared_routes"})


def run_carrier_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers each month with their shares of passengers and passenger-kilometres."""
    return compute_carrier_market_share(read_flights(spark, data_dir))


def run_route_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure market concentration for each route and year."""
    return route_concentration(read_flights(spark, data_dir))


def run_annual_route_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct carriers per route and year, which cannot be derived from monthly counts."""
    return count_annual_route_carriers(read_flights(spark, data_dir))


def run_carrier_network_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each carrier's five closest competitors per year by network overlap."""
    return compute_carrier_network_overlap(read_flights(spark, data_dir))
