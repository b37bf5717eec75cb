"""Dashboard export: write the four data outputs, then the refresh timestamp."""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.measures import total
from skytally.operators.aggregates import aggregate_by
from skytally.operators.pinning import checkpoint_with_metrics
from skytally.plans.dashboard import products
from skytally.plans.layers.build import Layers
from skytally.plans.layers.coordinates import (
    ENDPOINT_COORDINATE_COLUMNS,
    read_coordinates,
)
from skytally.plans.layers.marts import market_monthly, read_routes
from skytally.plans.layers.staging import read_flights
from skytally.schema import (
    DESTINATION,
    MARKET_MART_KEYS,
    ORIGIN,
    PAID_PASSENGERS,
    ROUTE_YEAR_KEYS,
    TOTAL_PAID_PASSENGERS,
    YEAR,
)
from skytally.session import run_concurrently, make_scratch_path
from skytally.sources import json_files
from skytally.sources.files import Location

ROUTES_OUTPUT = "rotas_mensal"
CARRIERS_OUTPUT = "rotas_empresas"
MARKET_OUTPUT = "mercado_mensal"
REGIONAL_OUTPUT = "regional_mensal"
DATA_OUTPUTS = (ROUTES_OUTPUT, CARRIERS_OUTPUT, MARKET_OUTPUT, REGIONAL_OUTPUT)

_ROUTE_YEAR_SCHEMA = f"{YEAR} bigint, {ORIGIN} string, {DESTINATION} string"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportOptions:
    """Top-N limits, output format and concurrency settings for the dashboard export."""

    top_routes: int = products.TOP_ROUTES_LIMIT
    top_carriers: int = products.TOP_CARRIERS_LIMIT
    market_as_array: bool = False
    one_at_a_time: bool = False


class DashboardFolder:
    """Reader and writer for the files that the dashboard loads."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "DashboardFolder":
        """Return a new dashboard folder under the session's shared scratch directory."""
        return cls(spark, make_scratch_path(spark, "dashboard"))

    def path(self, output: str) -> str:
        """Return an output's path. The market output grows with the data, so it is a directory."""
        return (
            f"{self.folder}/{output}"
            if output == MARKET_OUTPUT
            else f"{self.folder}/{output}.json"
        )

    def write_routes(self, top_routes: DataFrame) -> None:
        """Overwrite the JSON array of top routes."""
        json_files.write_json_array(
            top_routes, self.path(ROUTES_OUTPUT), products.ANNUAL_ROUTE_KEYS
        )

    def write_carriers(self, route_carriers: DataFrame) -> None:
        """Overwrite the JSON object that maps each route key to its top carriers."""
        path = self.path(CARRIERS_OUTPUT)
        json_files.write_json_object(
            route_carriers, path, "route_key", "empresas", ROUTE_YEAR_KEYS
        )

    def write_market(self, market: DataFrame, as_array: bool = False) -> None:
        """Overwrite the market records. If `as_array` is set, also write a single JSON array file;
        otherwise move any existing array file aside so stale data is not mistaken for current.
        """
        json_files.write_json_lines(market, self.path(MARKET_OUTPUT))
        array_path = f"{self.path(MARKET_OUTPUT)}.json"
        if as_array:
            records = self.read(MARKET_OUTPUT, market.schema).drop("record")
            json_files.write_json_array(records, array_path, MARKET_MART_KEYS)
        else:
            Location(self.spark, array_path).set_aside()

    def write_regional(self, regional: DataFrame) -> None:
        """Overwrite the JSON array of regional totals."""
        json_files.write_json_array(
            regional, self.path(REGIONAL_OUTPUT), products.REGIONAL_KEYS
        )

    def write_refresh_time(self, now: datetime | None = None) -> None:
        """Overwrite the metadata file with the timestamp the dashboard uses to show data freshness."""
        timestamp = (
            (now or datetime.now(UTC))
            .astimezone(UTC)
            .isoformat(timespec="microseconds")
        )
        Location(self.spark, self.path("metadata")).write_text(
            json.dumps({"atualizado_em": timestamp})
        )

    def refresh_time(self) -> str | None:
        """Return the published refresh timestamp, or None if no export has completed yet."""
        text = Location(self.spark, self.path("metadata")).read_text()
        return json.loads(text)["atualizado_em"] if text else None

    def write_once(
        self, output: str, run_id: str | None, write: Callable[[], None]
    ) -> None:
        """Call `write` unless the output is already marked complete for this `run_id`."""
        marker = Location(self.spark, f"{self.folder}/_progress/{output}")
        completed_run_id = marker.read_text()
        if run_id and completed_run_id == run_id:
            return
        if completed_run_id:
            marker.write_text("")
        write()
        if run_id:
            marker.write_text(run_id)

    def read(self, output: str, schema) -> DataFrame:
        """Read back the records of the routes, market or regional output."""
        return json_files.read_json_records(self.spark, self.path(output), schema)

    def summary(self) -> DataFrame:
        """Compute record counts and paid passengers per output and year from the exported files."""
        records = reduce(DataFrame.union, map(self._records, DATA_OUTPUTS))
        annual = aggregate_by(
            records,
            ["output", YEAR],
            records=F.count("*"),
            paid_passengers=total("paid"),
            with_coordinates=F.sum("mapped"),
        )
        counts = {
            name: total("records", F.col("output") == name) for name in DATA_OUTPUTS
        }
        checkpointed = checkpoint_with_metrics(annual, **counts)
        log.info("Records in %s: %s", self.folder, checkpointed.metrics)
        return checkpointed.frame

    def _records(self, output: str) -> DataFrame:
        year_expr = YEAR
        paid_expr = TOTAL_PAID_PASSENGERS
        has_coordinates_expr = "null"
        fields = [f"{YEAR} bigint", f"{TOTAL_PAID_PASSENGERS} bigint"]
        if output == ROUTES_OUTPUT:
            fields += [f"{name} double" for name in ENDPOINT_COORDINATE_COLUMNS]
            has_coordinates_expr = " and ".join(
                f"{name} is not null" for name in ENDPOINT_COORDINATE_COLUMNS
            )
        if output == CARRIERS_OUTPUT:
            carriers_schema = f"array<struct<{PAID_PASSENGERS}: bigint>>"
            records = json_files.read_json_object(
                self.spark, self.path(output), carriers_schema
            )
            year_expr = "bigint(substring_index(key, '|', 1))"
            paid_expr = (
                f"aggregate(value.{PAID_PASSENGERS}, 0L, (sum, next) -> sum + next)"
            )
        else:
            records = self.read(output, ", ".join(fields))
        projected = records.selectExpr(
            f"'{output}'", year_expr, paid_expr, f"int({has_coordinates_expr})"
        )
        return projected.toDF("output", YEAR, "paid", "mapped")


def export_dashboard(
    layers: Layers,
    coordinates: DataFrame,
    folder: str,
    options: ExportOptions = ExportOptions(),
    label: str | None = None,
    on_output: Callable[[str], None] = lambda output: None,
) -> DashboardFolder:
    """Overwrite the four data outputs in `folder`, updating the refresh timestamp once all succeed.

    Given a `label` that identifies the inputs, a restarted export skips the outputs it has already
    completed. `on_output` is called with the name of each data output as it completes.
    """
    spark = coordinates.sparkSession
    dashboard = DashboardFolder(spark, folder)
    run_params = [
        label,
        options.top_routes,
        options.top_carriers,
        options.market_as_array,
    ]
    run_id = json.dumps(run_params) if label else None

    def publish(output: str, write: Callable[[], None]) -> None:
        dashboard.write_once(output, run_id, write)
        on_output(output)

    def write_routes() -> None:
        top_routes = products.build_top_routes_annual(
            layers.routes, coordinates, options.top_routes
        )
        dashboard.write_routes(top_routes)

    def write_carriers() -> None:
        # Read back the exported routes to keep the two files consistent across a restart.
        top_routes = checkpoint_with_metrics(
            dashboard.read(ROUTES_OUTPUT, _ROUTE_YEAR_SCHEMA).drop("record")
        )
        route_carriers = products.build_route_carrier_share(
            layers.flights, top_routes, options.top_carriers
        )
        dashboard.write_carriers(route_carriers)

    def publish_routes_and_carriers() -> None:
        publish(ROUTES_OUTPUT, write_routes)
        publish(CARRIERS_OUTPUT, write_carriers)

    def publish_market() -> None:
        publish(
            MARKET_OUTPUT,
            lambda: dashboard.write_market(layers.market, options.market_as_array),
        )

    def publish_regional() -> None:
        regional = products.build_regional_monthly(layers.routes)
        publish(REGIONAL_OUTPUT, lambda: dashboard.write_regional(regional))

    jobs = (publish_routes_and_carriers, publish_market, publish_regional)
    if options.one_at_a_time:
        for job in jobs:
            job()
    else:
        run_concurrently(spark, *jobs)
    dashboard.write_refresh_time()
    return dashboard


def run_dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's four data outputs and the refresh timestamp, and summarise the files."""
    layers = Layers.stored(read_flights(spark, data_dir, spread=True))
    folder = make_scratch_path(spark, "dashboard")
    return export_dashboard(layers, read_coordinates(spark, data_dir), folder).summary()


def run_top_routes_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each year's 150 busiest routes with totals, load factor and coordinates."""
    routes = read_routes(spark, data_dir)
    coordinates = read_coordinates(spark, data_dir)
    top_routes = products.build_top_routes_annual(routes, coordinates)
    dashboard = DashboardFolder.scratch(spark)
    dashboard.write_routes(top_routes)
    return dashboard.read(ROUTES_OUTPUT, top_routes.schema).drop("record")


def run_route_carrier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the top five carriers of each top route with their share of its passengers."""
    layers = Layers.derived(read_flights(spark, data_dir))
    route_carriers = products.build_route_carrier_share(
        layers.flights, products.get_top_route_keys(layers.routes)
    )
    route_carriers = checkpoint_with_metrics(route_carriers).frame
    DashboardFolder.scratch(spark).write_carriers(route_carriers)
    return route_carriers


def run_market_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full market mart as JSON and return the parsed records with their raw text."""
    market = market_monthly(read_flights(spark, data_dir))
    dashboard = DashboardFolder.scratch(spark)
    dashboard.write_market(market)
    return dashboard.read(MARKET_OUTPUT, market.schema)


def run_regional_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export monthly totals and load factor per origin state and region."""
    regional = products.build_regional_monthly(read_routes(spark, data_dir))
    dashboard = DashboardFolder.scratch(spark)
    dashboard.write_regional(regional)
    return dashboard.read(REGIONAL_OUTPUT, regional.schema).drop("record")
