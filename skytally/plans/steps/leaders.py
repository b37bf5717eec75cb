"""Steps that derive the top routes and their top carriers from annual totals."""

from pyspark.sql import DataFrame, SparkSession

from skytally.operators.pinning import Pinned, checkpoint_with_metrics
from skytally.plans.dashboard import products
from skytally.plans.dashboard.cut import rank_routes
from skytally.plans.layers.coordinates import read_coordinates, with_coordinates
from skytally.plans.layers.marts import read_routes, routes_monthly
from skytally.plans.layers.staging import read_flights
from skytally.plans.scope import has_route
from skytally.schema import FILING_KEYS, PAID_PASSENGERS, ROUTE_KEYS


def read_flights_and_top_routes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Pinned]:
    """Return the staged flights and top route keys, the inputs to every carrier step."""
    flights = read_flights(spark, data_dir)
    return flights, products.get_top_route_keys(routes_monthly(flights))


def run_rank_in_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each year's routes by passengers, including those outside the top N."""
    return rank_routes(read_routes(spark, data_dir))


def run_top_n_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top N routes with their rank."""
    return products.select_top_routes(read_routes(spark, data_dir))


def run_coordinate_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up both endpoints' coordinates for every airport pair, with nulls where unmatched."""
    pairs = (
        read_flights(spark, data_dir).filter(has_route()).select(*ROUTE_KEYS).distinct()
    )
    return with_coordinates(
        pairs, checkpoint_with_metrics(read_coordinates(spark, data_dir)).for_join()
    )


def run_distinct_route_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (year, origin, destination) keys of the top routes."""
    return products.get_top_route_keys(read_routes(spark, data_dir)).frame


def run_route_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the dashboard's string lookup key to each top route."""
    return run_distinct_route_keys(spark, data_dir).withColumn(
        "route_key", products.route_key()
    )


def run_route_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source filings for the top routes."""
    return products.filter_to_top_routes(
        *read_flights_and_top_routes(spark, data_dir)
    ).select(*FILING_KEYS, PAID_PASSENGERS)


def run_share_of_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every carrier's share of each top route, regardless of carrier rank."""
    return products.compute_carrier_shares(
        *read_flights_and_top_routes(spark, data_dir)
    )


def run_top_k_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five carriers on each top route, one row per carrier."""
    return products.select_top_carriers(run_share_of_group(spark, data_dir))


def run_nest_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's top carriers as an array in rank order, without exporting it."""
    return products.build_route_carrier_share(
        *read_flights_and_top_routes(spark, data_dir)
    ).drop("route_key")
