"""Aggregate tables for the dashboard's charts and filters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.cells import all_non_empty
from skytally.functions.measures import finite, total
from skytally.functions.periods import is_valid_month, next_year
from skytally.operators.aggregates import aggregate_by, with_group_totals
from skytally.operators.pinning import Pinned, checkpoint_with_metrics
from skytally.plans.dashboard import products
from skytally.plans.layers.coordinates import (
    ENDPOINT_COORDINATE_COLUMNS,
    with_direct_distance,
    read_coordinates,
)
from skytally.plans.layers.marts import market_monthly, read_routes, routes_monthly
from skytally.plans.layers.staging import read_flights
from skytally.plans.scope import BASE_YEAR
from skytally.schema import (
    CARRIER,
    DEPARTURES,
    FLIGHT_GROUP,
    MONTH,
    FLIGHT_NATURE,
    ORIGIN_REGION,
    PAID_PASSENGERS,
    ROUTE_YEAR_KEYS,
    TOTAL_PAID_PASSENGERS,
    TOTAL_PASSENGERS,
    YEAR,
)

CUBE_DIMENSIONS = (YEAR, FLIGHT_NATURE, FLIGHT_GROUP, ORIGIN_REGION)


def aggregate_passengers_by_region(regional: DataFrame) -> DataFrame:
    """Compute each region's passengers and share by year. Rows with a null year cover all years."""
    totals = (
        regional.filter(all_non_empty(ORIGIN_REGION))
        .groupingSets([[YEAR, ORIGIN_REGION], [ORIGIN_REGION]], YEAR, ORIGIN_REGION)
        .agg(F.sum(TOTAL_PASSENGERS).alias(TOTAL_PASSENGERS))
    )
    totals = with_group_totals(
        checkpoint_with_metrics(totals), [YEAR], everyone=F.sum(TOTAL_PASSENGERS)
    ).frame
    share = F.try_divide(TOTAL_PASSENGERS, "everyone").alias("share")
    return totals.select(YEAR, ORIGIN_REGION, TOTAL_PASSENGERS, share)


def get_top_routes_by_carrier(
    flights: DataFrame, top_routes: Pinned, limit: int = products.TOP_CARRIERS_LIMIT
) -> DataFrame:
    """For each carrier code, return the top routes where it ranks among the top `limit` carriers."""
    top_carriers = products.select_top_carriers(
        products.compute_carrier_shares(flights, top_routes), limit
    )
    carrier_totals = aggregate_by(
        top_carriers.filter(all_non_empty(CARRIER)),
        [*ROUTE_YEAR_KEYS, CARRIER],
        carrier_passengers=total(PAID_PASSENGERS),
    )
    return carrier_totals.join(top_routes.for_join(), list(ROUTE_YEAR_KEYS)).select(
        CARRIER,
        *products.ANNUAL_ROUTE_KEYS,
        TOTAL_PASSENGERS,
        "carrier_passengers",
        *ENDPOINT_COORDINATE_COLUMNS,
    )


def annual_traffic_trend(market: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Compute paid passengers per year, with ratios to the base year and the previous year.

    `months` counts the distinct valid months reported, which identifies incomplete years.
    """
    month_count = F.count_distinct(F.when(is_valid_month(), F.col(MONTH)))
    annual = checkpoint_with_metrics(
        aggregate_by(
            market,
            [YEAR],
            months=month_count,
            **{TOTAL_PAID_PASSENGERS: F.sum(TOTAL_PAID_PASSENGERS)},
        ),
        base=F.max(F.when(F.col(YEAR) == base_year, F.col(TOTAL_PAID_PASSENGERS))),
    )
    previous = annual.for_join().select(
        next_year().alias(YEAR), F.col(TOTAL_PAID_PASSENGERS).alias("previous")
    )
    return annual.frame.join(previous, YEAR, "left").select(
        YEAR,
        "months",
        TOTAL_PAID_PASSENGERS,
        F.try_divide(
            TOTAL_PAID_PASSENGERS, F.lit(annual.metrics["base"]).cast("long")
        ).alias("ratio_to_base"),
        F.try_divide(TOTAL_PAID_PASSENGERS, "previous").alias("ratio_to_previous"),
    )


def build_regional_by_carrier(flights: DataFrame) -> DataFrame:
    """Build the monthly regional totals separately for each carrier code."""
    return products.build_regional_monthly(
        routes_monthly(flights, [CARRIER]), [CARRIER]
    )


def traffic_cube(flights: DataFrame) -> DataFrame:
    """Compute totals for every combination of the dashboard's four filters.

    `rolled_up` is the grouping ID, with one bit per rolled-up dimension and year as the highest bit.
    Rows are pre-aggregated by carrier and dimensions, so the cube expands totals rather than raw rows.
    """
    preaggregated = aggregate_by(
        flights,
        [*CUBE_DIMENSIONS, CARRIER],
        departures=F.sum(DEPARTURES),
        paid=F.sum(PAID_PASSENGERS),
        ask=F.sum(finite("ask")),
        rpk=F.sum(finite("rpk")),
    )
    cube = preaggregated.cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("long").alias("rolled_up"),
        total("departures").alias("departures"),
        total("paid").alias("paid_passengers"),
        F.try_divide(total("rpk"), total("ask")).alias("load_factor"),
        F.count_distinct(CARRIER).alias("carriers"),
    )
    return cube.select("rolled_up", *cube.drop("rolled_up").columns)


def aggregate_map_grid_flows(
    flights: DataFrame, coordinates: DataFrame, cell_degrees: int = 5
) -> DataFrame:
    """Aggregate routes with coordinates into yearly flows between grid cells, keyed by southwest corner."""

    def floor_to_grid(coordinate: str) -> Column:
        whole_degrees = F.floor(coordinate)
        return whole_degrees - F.pmod(whole_degrees, F.lit(cell_degrees))

    routes = aggregate_by(
        flights,
        ROUTE_YEAR_KEYS,
        departures=F.sum(DEPARTURES),
        paid=F.sum(PAID_PASSENGERS),
    )
    names = (
        "origin_cell_lat",
        "origin_cell_lon",
        "destination_cell_lat",
        "destination_cell_lon",
    )
    cell_keys = [
        floor_to_grid(coordinate).alias(name)
        for coordinate, name in zip(ENDPOINT_COORDINATE_COLUMNS, names)
    ]
    return aggregate_by(
        with_direct_distance(routes, coordinates),
        [YEAR, *cell_keys],
        routes=F.count("*"),
        departures=total("departures"),
        paid_passengers=total("paid"),
    )


def run_passengers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the passengers-by-region chart data, for each year and for all years."""
    return aggregate_passengers_by_region(
        products.build_regional_monthly(read_routes(spark, data_dir))
    )


def run_routes_for_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data for the route map's carrier filter."""
    flights = read_flights(spark, data_dir)
    top_routes = products.build_top_routes_annual(
        routes_monthly(flights), read_coordinates(spark, data_dir)
    )
    map_routes = top_routes.select(
        *products.ANNUAL_ROUTE_KEYS, TOTAL_PASSENGERS, *ENDPOINT_COORDINATE_COLUMNS
    )
    return get_top_routes_by_carrier(flights, checkpoint_with_metrics(map_routes))


def run_annual_traffic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the annual trend in paid passengers."""
    return annual_traffic_trend(market_monthly(read_flights(spark, data_dir)))


def run_regional_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data for the regional view's carrier filter."""
    return build_regional_by_carrier(read_flights(spark, data_dir))


def run_traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute totals for every combination of the year, nature, flight group and region filters."""
    return traffic_cube(read_flights(spark, data_dir))


def run_map_grid_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the whole network into flows between five-degree grid cells."""
    return aggregate_map_grid_flows(
        read_flights(spark, data_dir), read_coordinates(spark, data_dir)
    )
