"""Completeness checks: duplicate filings, reporting gaps and reconciliation between data products."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.cells import all_non_empty
from skytally.functions.fingerprints import DIGEST_COLUMNS, with_row_digest
from skytally.functions.measures import total
from skytally.functions.periods import month_start_date, is_valid_period, month_number
from skytally.operators.aggregates import aggregate_by
from skytally.plans.layers.marts import build_route_aggregates
from skytally.plans.layers.staging import read_flights
from skytally.plans.scope import (
    explode_endpoints,
    has_route,
    has_service,
    has_departures,
)
from skytally.schema import (
    CARRIER,
    DEPARTURES,
    FILING_KEYS,
    FILING_VALUE_COLUMNS,
    ORIGIN_STATE,
    PAID_PASSENGERS,
    PERIOD_KEYS,
    ROUTE_MART_KEYS,
    TOTAL_PAID_PASSENGERS,
    TOTAL_PASSENGERS,
)


def duplicate_filings(flights: DataFrame) -> DataFrame:
    """Return filings with multiple rows, with their version count and double-counted passengers.

    One version means the rows are exact duplicates; more than one means they conflict.
    """
    hashed_rows = with_row_digest(flights, FILING_VALUE_COLUMNS)
    versions = aggregate_by(
        hashed_rows,
        [*FILING_KEYS, PAID_PASSENGERS, *DIGEST_COLUMNS],
        copies=F.count("*"),
    )
    filings = aggregate_by(
        versions,
        FILING_KEYS,
        row_count=F.sum("copies"),
        versions=F.count("*"),
        paid_passengers=total(F.col(PAID_PASSENGERS) * F.col("copies")),
        copied_passengers=total(F.col(PAID_PASSENGERS) * (F.col("copies") - 1)),
    )
    return filings.filter("row_count > 1")


def layer_reconciliation(flights: DataFrame) -> DataFrame:
    """Reconcile monthly paid passengers across the market, route and regional products.

    The route mart excludes rows without an airport code, the regional product also excludes rows
    without an origin state, and the route ranking omits route-months with no free passenger count.
    A single aggregation at the route mart's grain, before its filter, covers all three differences.
    """
    route_totals = aggregate_by(flights, ROUTE_MART_KEYS, **build_route_aggregates())
    has_endpoints = has_route()
    has_state = all_non_empty(ORIGIN_STATE)
    return aggregate_by(
        route_totals,
        PERIOD_KEYS,
        market_paid=total(TOTAL_PAID_PASSENGERS),
        routes_paid=total(TOTAL_PAID_PASSENGERS, has_endpoints),
        regional_paid=total(TOTAL_PAID_PASSENGERS, has_endpoints & has_state),
        without_endpoint=total(TOTAL_PAID_PASSENGERS, ~has_endpoints),
        without_state=total(TOTAL_PAID_PASSENGERS, has_endpoints & ~has_state),
        missing_from_total=total(
            TOTAL_PAID_PASSENGERS, has_endpoints & F.isnull(TOTAL_PASSENGERS)
        ),
    )


def find_carrier_reporting_gaps(flights: DataFrame) -> DataFrame:
    """Find ranges of missing months between each carrier's first and last filing."""
    valid_filings = flights.filter(all_non_empty(CARRIER) & is_valid_period())
    months = valid_filings.select(CARRIER, month_number().alias("month")).distinct()
    next_filed_month = F.lead("month").over(
        Window.partitionBy(CARRIER).orderBy("month")
    )
    gaps = months.withColumn("following", next_filed_month).select(
        CARRIER,
        month_start_date(F.col("month") + 1).alias("gap_start"),
        month_start_date(F.col("following") - 1).alias("gap_end"),
        F.expr("following - month - 1 as months"),
    )
    return gaps.filter("months > 0")


def find_unbalanced_airports(
    flights: DataFrame, tolerance: float = 0.2, min_imbalance: int = 5
) -> DataFrame:
    """Find airport-months where a carrier's departure and arrival counts are inconsistent.

    Every arriving aircraft departs again, so the counts should match apart from a few flights at
    month boundaries. A difference of at least `min_imbalance` flights and more than `tolerance` of
    the larger count indicates a leg that is missing, duplicated or filed under another code.
    """
    endpoints = flights.filter(
        has_service() & has_departures() & is_valid_period()
    ).select("*", explode_endpoints())
    counts = aggregate_by(
        endpoints,
        [CARRIER, "airport", *PERIOD_KEYS],
        departures=total(DEPARTURES, F.col("leaving")),
        arrivals=total(DEPARTURES, ~F.col("leaving")),
    ).withColumn("surplus_departures", F.col("departures") - F.col("arrivals"))
    imbalance = F.abs("surplus_departures")
    larger_count = F.greatest("departures", "arrivals")
    return counts.filter(
        (imbalance >= min_imbalance) & (imbalance / larger_count > tolerance)
    )


def run_duplicate_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate filings and their double-counted passengers."""
    return duplicate_filings(read_flights(spark, data_dir, spread=True))


def run_layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile passenger totals across the market, route and regional products."""
    return layer_reconciliation(read_flights(spark, data_dir))


def run_carrier_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive months in which a carrier has no filings."""
    return find_carrier_reporting_gaps(read_flights(spark, data_dir))


def run_unbalanced_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing or duplicate legs by comparing each carrier's departures and arrivals."""
    return find_unbalanced_airports(read_flights(spark, data_dir))
