"""Full route exports for bulk users, written in parallel as JSON Lines directories."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.aggregates import aggregate_by
from skytally.operators.pinning import checkpoint_with_metrics
from skytally.operators.ranking import ascending, sort_with_row_number
from skytally.plans.dashboard.products import route_key
from skytally.plans.layers.coordinates import (
    ENDPOINT_COORDINATE_COLUMNS,
    read_coordinates,
    with_coordinates,
)
from skytally.plans.layers.marts import load_factor, read_routes
from skytally.plans.layers.staging import read_flights
from skytally.plans.scope import has_route
from skytally.schema import CARRIER, MONTH, ROUTE_MART_KEYS, ROUTE_YEAR_KEYS
from skytally.session import make_scratch_path
from skytally.sources.json_files import read_json_records, write_json_lines


def all_routes(routes: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Return the full route mart with coordinates, sorted by key and numbered in `position`.

    A sort evaluates its input twice, first to sample the range partition bounds. Broadcast joins
    preserve order, so coordinates are joined after the sort unless they are too large to broadcast.
    """
    airports = checkpoint_with_metrics(coordinates)
    sort_order = ascending(ROUTE_MART_KEYS)
    if not airports.small:
        enriched = with_coordinates(routes, airports.for_join())
        return sort_with_row_number(enriched, sort_order, "position")
    numbered = sort_with_row_number(routes, sort_order, "position")
    enriched = with_coordinates(numbered, airports.for_join())
    return enriched.select(*routes.columns, *ENDPOINT_COORDINATE_COLUMNS, "position")


def route_details(flights: DataFrame) -> DataFrame:
    """Return one record per route and year, with load factors by month and by carrier.

    Grouping sets compute both breakdowns in one pass. Only aggregated rows are collected into arrays.
    """
    grouping_sets = [[*ROUTE_YEAR_KEYS, MONTH], [*ROUTE_YEAR_KEYS, CARRIER]]
    totals = (
        flights.filter(has_route())
        .groupingSets(grouping_sets, *ROUTE_YEAR_KEYS, MONTH, CARRIER)
        .agg(F.sum("ask").alias("total_ask"), F.sum("rpk").alias("total_rpk"))
        .withColumn("load_factor", load_factor())
    )

    def collect_sorted_entries(key: str, condition: Column) -> Column:
        entry = F.struct(key, "total_ask", "total_rpk", "load_factor").alias("entry")
        nulls_last = F.struct(F.isnull(key), entry)
        return F.sort_array(F.collect_list(F.when(condition, nulls_last)))["entry"]

    return aggregate_by(
        totals,
        ROUTE_YEAR_KEYS,
        route_key=route_key(),
        months=collect_sorted_entries(MONTH, F.isnotnull(MONTH)),
        carriers=collect_sorted_entries(CARRIER, F.isnull(MONTH)),
    )


def export_records(records: DataFrame, folder: str) -> DataFrame:
    """Overwrite the export in `folder` and read the written records back."""
    write_json_lines(records, folder)
    return read_json_records(records.sparkSession, folder, records.schema).drop(
        "record"
    )


def run_all_routes_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every monthly route with coordinates, sorted by key within and across files."""
    records = all_routes(
        read_routes(spark, data_dir), read_coordinates(spark, data_dir)
    )
    return export_records(records, make_scratch_path(spark, "all-routes"))


def run_route_detail_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one nested record per route and year with monthly and per-carrier load factors."""
    records = route_details(read_flights(spark, data_dir))
    return export_records(records, make_scratch_path(spark, "route-details"))
