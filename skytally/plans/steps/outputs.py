"""Steps that serialize the final tables to JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.json_text import to_json_with_nulls, nullify_non_finite
from skytally.operators.aggregates import roll_up, aggregate_by
from skytally.operators.ranking import ascending, sort_with_row_number
from skytally.plans.dashboard import products
from skytally.plans.dashboard.export import (
    CARRIERS_OUTPUT,
    DashboardFolder,
    run_dashboard_export,
)
from skytally.plans.layers.marts import read_routes
from skytally.plans.steps.leaders import read_flights_and_top_routes
from skytally.schema import ORIGIN_STATE, TOTAL_PAID_PASSENGERS, YEAR
from skytally.session import make_scratch_path
from skytally.sources import json_files


def run_nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN and infinite values in the route mart with null for JSON compatibility."""
    return nullify_non_finite(read_routes(spark, data_dir))


def run_key_ordered_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to the regional records in export order."""
    regional = products.build_regional_monthly(read_routes(spark, data_dir))
    return sort_with_row_number(regional, ascending(products.REGIONAL_KEYS), "position")


def run_rows_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each regional record to a JSON string."""
    regional = products.build_regional_monthly(read_routes(spark, data_dir))
    return regional.select(
        *products.REGIONAL_KEYS, to_json_with_nulls(F.struct("*")).alias("record")
    )


def run_json_records_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write passenger totals per year and state as one JSON array and read it back."""
    regional = products.build_regional_monthly(read_routes(spark, data_dir))
    state_totals = roll_up(regional, [YEAR, ORIGIN_STATE], [TOTAL_PAID_PASSENGERS])
    path = f"{make_scratch_path(spark, 'states')}/states.json"
    json_files.write_json_array(state_totals, path, [YEAR, ORIGIN_STATE])
    return json_files.read_json_records(spark, path, state_totals.schema).drop("record")


def run_json_keyed_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a JSON object mapping route keys to carriers and read its entries back."""
    route_carriers = products.build_route_carrier_share(
        *read_flights_and_top_routes(spark, data_dir)
    )
    dashboard = DashboardFolder.scratch(spark)
    dashboard.write_carriers(route_carriers)
    value_type = dict(route_carriers.dtypes)["empresas"]
    entries = json_files.read_json_object(
        spark, dashboard.path(CARRIERS_OUTPUT), value_type
    )
    return entries.toDF("route_key", "empresas")


def run_output_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard and count the records in each data output."""
    return aggregate_by(
        run_dashboard_export(spark, data_dir), ["output"], records=F.sum("records")
    )
