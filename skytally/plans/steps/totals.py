"""Steps that aggregate staged rows into monthly and annual totals."""

from pyspark.sql import DataFrame, SparkSession

from skytally.functions.cells import all_non_empty
from skytally.functions.measures import null_to_zero
from skytally.plans.dashboard import products
from skytally.plans.layers.marts import load_factor, market_monthly, read_routes
from skytally.plans.layers.staging import read_flights
from skytally.plans.scope import has_route
from skytally.schema import (
    CARRIER_COUNT,
    ORIGIN_STATE,
    PAID_PASSENGERS,
    ROUTE_MART_KEYS,
    TOTAL_FREE_PASSENGERS,
    TOTAL_PAID_PASSENGERS,
    TOTAL_PASSENGERS,
)


def run_grouped_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum paid passengers per year, route and carrier; null where no count was reported."""
    return products.carrier_passengers(
        read_flights(spark, data_dir).filter(has_route())
    )


def run_null_to_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's passenger count per route alongside its zero-filled display value."""
    return run_grouped_sum(spark, data_dir).withColumn(
        "listed", null_to_zero(PAID_PASSENGERS)
    )


def run_distinct_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct carrier codes per route-month."""
    return read_routes(spark, data_dir).select(*ROUTE_MART_KEYS, CARRIER_COUNT)


def run_sum_of_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid and free passengers per route-month and their sum (null if either is null)."""
    passenger_cols = (TOTAL_PAID_PASSENGERS, TOTAL_FREE_PASSENGERS, TOTAL_PASSENGERS)
    return read_routes(spark, data_dir).select(*ROUTE_MART_KEYS, *passenger_cols)


def run_ratio_of_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route-month's load factor with its underlying ASK and RPK totals."""
    measure_cols = ("total_ask", "total_rpk", "load_factor")
    return read_routes(spark, data_dir).select(*ROUTE_MART_KEYS, *measure_cols)


def run_safe_divide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a load factor to the market mart; null for a carrier that offered no seats."""
    return market_monthly(read_flights(spark, data_dir)).withColumn(
        "load_factor", load_factor()
    )


def run_origin_state_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route-months that have an origin state and therefore feed the regional product."""
    return read_routes(spark, data_dir).filter(all_non_empty(ORIGIN_STATE))


def run_zero_fill_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up routes to annual totals, filling with 0 where no month reported a value."""
    return products.aggregate_annual_routes(read_routes(spark, data_dir)).drop(
        "load_factor"
    )


def run_rollup_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's annual load factor, computed from its annual totals."""
    annual = products.aggregate_annual_routes(read_routes(spark, data_dir))
    return annual.select(*products.ANNUAL_ROUTE_KEYS, "load_factor")
