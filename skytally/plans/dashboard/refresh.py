"""End-to-end monthly refresh of all tables and dashboard outputs from the two input files."""

from contextlib import suppress
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from skytally.plans.dashboard.export import (
    DashboardFolder,
    ExportOptions,
    export_dashboard,
)
from skytally.plans.layers.build import LAYER_NAMES, Layers, build_layers
from skytally.plans.layers.coordinates import (
    get_airport_coordinates,
    read_airport_file,
    read_coordinates,
)
from skytally.plans.layers.loading import load_delivery, restore_delivery
from skytally.plans.layers.staging import stage
from skytally.session import run_concurrently, make_scratch_path
from skytally.sources.delimited import write_lines
from skytally.sources.files import Location
from skytally.sources.tables import last_two_delivery_dates, select_delivery, read_table
from skytally.sources.warehouse import Warehouse


class RefreshStopped(Exception):
    """Raised from an `on_output` callback to stop a refresh between two outputs."""


def build_export_label(
    label: str | None, warehouse: Warehouse, airports_path: str
) -> str | None:
    """Append the published layer and airport file versions to `label` so changes invalidate it."""
    airports_file = Location(warehouse.spark, airports_path)
    return label and " ".join(
        [label, *map(warehouse.stamp, LAYER_NAMES), airports_file.stamp()]
    )


def full_refresh(
    spark: SparkSession,
    statistics_path: str,
    airports_path: str,
    warehouse_root: str,
    dashboard_folder: str,
    options: ExportOptions = ExportOptions(),
    label: str | None = None,
    by_year: bool = False,
) -> DataFrame:
    """Load the delivery, rebuild the layers, export the dashboard and summarise its outputs.

    Rerun to recover from any failure. With the same `label`, such as the delivery date, tables and
    outputs already completed from the same files are skipped; without a label, everything is
    rebuilt. A file counts as unchanged if its path, size and modification time match.
    """
    # Read the airport file first so that an invalid header fails the run before anything is written.
    coordinates = get_airport_coordinates(read_airport_file(spark, airports_path))
    warehouse = Warehouse(spark, warehouse_root)
    load_delivery(warehouse, statistics_path, label)
    layers = build_layers(warehouse, label=label, by_year=by_year)
    label = build_export_label(label, warehouse, airports_path)
    return export_dashboard(
        layers, coordinates, dashboard_folder, options, label
    ).summary()


def simulate_refresh_restart(
    archive: DataFrame, coordinates: DataFrame, folder: str
) -> DashboardFolder:
    """Simulate failure recovery using the archive's last two deliveries.

    Publish the previous delivery, interrupt the refresh to the latest one after its first output,
    verify that the refresh timestamp is unchanged, then rerun the refresh.
    """

    @cache
    def get_layers(delivery_date: date | None) -> Layers:
        return Layers.stored(stage(select_delivery(archive, delivery_date)))

    def refresh(delivery_date: date | None, **kwargs) -> DashboardFolder:
        return export_dashboard(
            get_layers(delivery_date),
            coordinates,
            folder,
            label=str(delivery_date),
            **kwargs,
        )

    def stop_refresh(output: str) -> None:
        raise RefreshStopped(f"Stopped after {output}.")

    previous_date, latest_date = last_two_delivery_dates(archive)
    published_at = refresh(previous_date).refresh_time() if previous_date else None
    with suppress(RefreshStopped):
        refresh(
            latest_date,
            options=ExportOptions(one_at_a_time=True),
            on_output=stop_refresh,
        )
    if DashboardFolder(archive.sparkSession, folder).refresh_time() != published_at:
        raise RuntimeError("An unfinished refresh changed the published refresh time.")
    return refresh(latest_date)


def run_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full monthly refresh on the latest archived delivery file and the airport file."""
    deliveries = read_table(spark, data_dir, "delivery_lines")
    airports = read_table(spark, data_dir, "airport_lines")
    work_dir = make_scratch_path(spark, "refresh")
    input_paths = run_concurrently(
        spark,
        lambda: restore_delivery(deliveries, last_two_delivery_dates(deliveries)[-1]),
        lambda: write_lines(airports, f"{work_dir}/airports"),
    )
    return full_refresh(
        spark, *input_paths, f"{work_dir}/warehouse", f"{work_dir}/dashboard"
    )


def run_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a refresh, restart it, and summarise the resulting dashboard outputs."""
    archive = read_table(spark, data_dir, "stats_archive")
    folder = make_scratch_path(spark, "dashboard")
    return simulate_refresh_restart(
        archive, read_coordinates(spark, data_dir), folder
    ).summary()
