"""The command line. Cluster settings come from `spark-submit` or Spark's own configuration."""

import argparse
import logging
from collections.abc import Callable, Sequence

from skytally.catalog import jobs
from skytally.plans.dashboard.export import ExportOptions, export_dashboard
from skytally.plans.dashboard.refresh import build_export_label, full_refresh
from skytally.plans.layers.build import (
    LAYER_NAMES,
    Layers,
    build_layers,
    summarize_layers,
)
from skytally.plans.layers.coordinates import get_airport_coordinates, read_airport_file
from skytally.plans.layers.loading import MALFORMED_LINES_TABLE, load_delivery
from skytally.plans.quality.deliveries import validate_file
from skytally.schema import YEAR
from skytally.session import build_session
from skytally.sources.warehouse import Warehouse
from skytally.streaming import alerts, ingest, marts
from skytally.streaming.runtime import StreamOptions

STREAMS = {
    "staging": ingest.start_staging,
    "distinct-rows": ingest.start_distinct_rows,
    "route-mart": marts.start_route_mart,
    "latest-market": marts.start_latest_market,
    "revision-alerts": alerts.start_revision_alerts,
}

_SUMMARY_ROWS = 500

_OPTIONS = {
    "--statistics": {"required": True, "help": "the delivered statistics file"},
    "--airports": {"required": True, "help": "the airport file"},
    "--warehouse": {"required": True, "help": "the folder that holds the tables"},
    "--dashboard": {"required": True, "help": "the folder for the dashboard's files"},
    "--label": {"help": "names the inputs, so that a restart keeps what was finished"},
    "--top-routes": {
        "type": int,
        "default": ExportOptions.top_routes,
        "help": "routes a year",
    },
    "--top-carriers": {
        "type": int,
        "default": ExportOptions.top_carriers,
        "help": "on a route",
    },
    "--market-as-array": {
        "action": "store_true",
        "help": "also write the market as one file",
    },
    "--by-year": {"action": "store_true", "help": "partition the layers by year"},
    "--database": {
        "help": "also register the layers in this database of Spark's catalog"
    },
    "--source": {
        "help": "a raw table in Spark's catalog to use instead of the warehouse's"
    },
    "--data": {"required": True, "help": "the folder that holds the input tables"},
    "--publish-to": {
        "help": "a warehouse to keep the result in; otherwise it is only shown"
    },
    "--inbox": {"required": True, "help": "the folder in which Parquet files arrive"},
    "--interval": {"help": "keep watching at this pace, such as '1 minute'"},
    "--state-partitions": {"type": int, "help": "fixed when a job first starts"},
}
_LAYER_OPTIONS = ("--warehouse", "--by-year", "--database")
_EXPORT_OPTIONS = (
    "--dashboard",
    "--label",
    "--top-routes",
    "--top-carriers",
    "--market-as-array",
)


def _get_warehouse(arguments: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), arguments.warehouse)


def _export_options(arguments: argparse.Namespace) -> ExportOptions:
    return ExportOptions(
        arguments.top_routes, arguments.top_carriers, arguments.market_as_array
    )


def _register_layers(arguments: argparse.Namespace) -> None:
    for name in LAYER_NAMES if arguments.database else ():
        _get_warehouse(arguments).register(name, arguments.database)


def _refresh(arguments: argparse.Namespace) -> None:
    """Load a delivery, rebuild every layer and export the dashboard."""
    paths = (
        arguments.statistics,
        arguments.airports,
        arguments.warehouse,
        arguments.dashboard,
    )
    how = (_export_options(arguments), arguments.label, arguments.by_year)
    summary = full_refresh(build_session(), *paths, *how)
    _register_layers(arguments)
    summary.orderBy("output", YEAR).show(_SUMMARY_ROWS)


def _validate(arguments: argparse.Namespace) -> int:
    """Check a delivery without loading it; fails if its header is wrong or its history shrank."""
    verdict = validate_file(_get_warehouse(arguments), arguments.statistics)
    print(*(f"{name}: {value}" for name, value in verdict.asDict().items()), sep="\n")
    return 0 if verdict.header_ok and not verdict.shrank else 1


def _load(arguments: argparse.Namespace) -> None:
    """Replace the raw table with a delivery."""
    warehouse = _get_warehouse(arguments)
    loaded = load_delivery(warehouse, arguments.statistics, arguments.label).count()
    print(
        f"{loaded} rows loaded, {warehouse.table(MALFORMED_LINES_TABLE).count()} lines set aside"
    )


def _build(arguments: argparse.Namespace) -> None:
    """Rebuild the staging layer and both marts from the raw table."""
    how = (arguments.source, arguments.label, arguments.by_year)
    layers = build_layers(_get_warehouse(arguments), *how)
    _register_layers(arguments)
    summarize_layers(layers).orderBy("layer", YEAR).show(_SUMMARY_ROWS)


def _export(arguments: argparse.Namespace) -> None:
    """Export the dashboard from the published layers."""
    warehouse = _get_warehouse(arguments)
    coordinates = get_airport_coordinates(
        read_airport_file(warehouse.spark, arguments.airports)
    )
    label = build_export_label(arguments.label, warehouse, arguments.airports)
    how = (arguments.dashboard, _export_options(arguments), label)
    dashboard = export_dashboard(Layers.published(warehouse), coordinates, *how)
    dashboard.summary().orderBy("output", YEAR).show(_SUMMARY_ROWS)


def _list(_: argparse.Namespace) -> None:
    """List the jobs that `run` accepts."""
    for name, job in jobs().items():
        print(f"{name:30}{job.__doc__}")


def _run(arguments: argparse.Namespace) -> None:
    """Run one job on a folder of input tables."""
    spark = build_session()
    result = jobs()[arguments.job](spark, arguments.data)
    if arguments.publish_to:
        result = Warehouse(spark, arguments.publish_to).publish(arguments.job, result)
    result.show()


def _stream(arguments: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    options = StreamOptions(
        arguments.interval, state_partitions=arguments.state_partitions
    )
    STREAMS[arguments.job](
        _get_warehouse(arguments), arguments.inbox, options
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skytally", description="Air-transport statistics."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable, *options: str) -> argparse.ArgumentParser:
        added = commands.add_parser(action.__name__.lstrip("_"), help=action.__doc__)
        added.set_defaults(action=action)
        for option in options:
            added.add_argument(option, **_OPTIONS[option])
        return added

    command(_refresh, "--statistics", "--airports", *_LAYER_OPTIONS, *_EXPORT_OPTIONS)
    command(_validate, "--statistics", "--warehouse")
    command(_load, "--statistics", "--warehouse", "--label")
    command(_build, *_LAYER_OPTIONS, "--source", "--label")
    command(_export, "--airports", "--warehouse", *_EXPORT_OPTIONS)
    command(_list)
    command(_run, "--data", "--publish-to").add_argument(
        "job", choices=jobs(), metavar="job"
    )
    stream = command(
        _stream, "--inbox", "--warehouse", "--interval", "--state-partitions"
    )
    stream.add_argument("job", choices=STREAMS)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("skytally").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    return arguments.action(arguments) or 0
