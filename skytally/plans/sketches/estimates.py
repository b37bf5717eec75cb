"""Approximate distinct counts, quantiles and heavy-hitter routes from mergeable sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.measures import is_finite
from skytally.operators.aggregates import aggregate_by
from skytally.operators.heavy_hitters import find_heavy_hitters
from skytally.plans.layers.marts import read_routes
from skytally.plans.layers.staging import read_flights
from skytally.plans.scope import has_route
from skytally.schema import (
    CARRIER,
    FLIGHT_NATURE,
    ORIGIN,
    PAID_PASSENGERS,
    PERIOD_KEYS,
    ROUTE_KEYS,
    SERVICE_KEYS,
    YEAR,
)
from skytally.sources.warehouse import Warehouse

SKETCH_TABLE = "origin_month_sketches"
QUANTILES = {"p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99}

# 2^14 registers: 16 KB for a full sketch, and a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14


def build_hll_sketches(flights: DataFrame) -> DataFrame:
    """Build row counts and HyperLogLog sketches of carriers and services per origin and month."""

    def build_sketch(*columns: str) -> Column:
        # Hash first: the sketch ignores empty strings, which count as a carrier code here.
        return F.hll_sketch_agg(F.xxhash64(*columns), _HLL_LG_CONFIG_K)

    return aggregate_by(
        flights.filter(has_route() & F.isnotnull(CARRIER)),
        [ORIGIN, *PERIOD_KEYS],
        row_count=F.count("*"),
        carriers=build_sketch(CARRIER),
        services=build_sketch(*SERVICE_KEYS),
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per origin and year; a null origin or year marks a total row."""
    unions = {name: F.hll_union_agg(name) for name in ("carriers", "services")}
    yearly = aggregate_by(
        sketches, [ORIGIN, YEAR], row_count=F.sum("row_count"), **unions
    )
    estimates = (
        F.hll_sketch_estimate(union).alias(name) for name, union in unions.items()
    )
    return yearly.cube(ORIGIN, YEAR).agg(
        F.sum("row_count").alias("row_count"), *estimates
    )


def estimate_load_factor_quantiles(
    routes: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate `QUANTILES` of the route mart's finite load factors per year and flight nature."""
    estimates = F.percentile_approx(
        "load_factor", list(QUANTILES.values()), round(1 / rank_error)
    )
    return aggregate_by(
        routes.filter(is_finite("load_factor")),
        [YEAR, FLIGHT_NATURE],
        route_months=F.count("*"),
        **{name: estimates[index] for index, name in enumerate(QUANTILES)},
    )


def find_heavy_hitter_routes(
    flights: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find routes with at least `min_share` of yearly passengers, without shuffling all routes."""
    passenger_flights = flights.filter(has_route() & (F.col(PAID_PASSENGERS) > 0))
    return find_heavy_hitters(
        passenger_flights, [YEAR], ROUTE_KEYS, PAID_PASSENGERS, min_share, max_error
    ).withColumnsRenamed(
        {"group_weight": "year_passengers", "estimate": "estimated_passengers"}
    )


def run_approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct carriers and services at coarser grains from stored monthly sketches."""
    sketches = build_hll_sketches(read_flights(spark, data_dir))
    return roll_up_sketches(Warehouse.scratch(spark).publish(SKETCH_TABLE, sketches))


def run_approx_load_factor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of monthly route load factors for each year and flight nature."""
    return estimate_load_factor_quantiles(read_routes(spark, data_dir))


def run_approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's heavy-hitter routes with a known error bound."""
    return find_heavy_hitter_routes(read_flights(spark, data_dir))
