"""Steps that ingest and clean the input files."""

from pyspark.sql import DataFrame, SparkSession

from skytally.plans.layers.build import LAYER_NAMES, Layers, summarize_layers
from skytally.plans.layers.coordinates import (
    filter_complete_airports,
    deduplicate_airports,
    read_airport_file,
)
from skytally.plans.layers.loading import RAW_TABLE, read_delivery, restore_delivery
from skytally.plans.layers.staging import has_valid_period, read_flights
from skytally.plans.scope import has_route
from skytally.schema import (
    MEASURE_COLUMNS,
    FILING_KEYS,
    INTEGER_COLUMNS,
    PAID_PASSENGERS,
    STAGED_NAMES,
    TRIMMED_COLUMNS,
)
from skytally.session import make_scratch_path
from skytally.sources.delimited import write_lines
from skytally.sources.tables import last_two_delivery_dates, select_delivery, read_table
from skytally.sources.warehouse import Warehouse


def run_raw_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest delivery file as 38 string columns, without loading it into the warehouse."""
    lines = read_table(spark, data_dir, "delivery_lines")
    return read_delivery(
        spark, restore_delivery(lines, last_two_delivery_dates(lines)[-1])
    )


def run_snapshot_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the raw table with the last two deliveries in order, leaving only the latest."""
    archive = read_table(spark, data_dir, "stats_archive")
    warehouse = Warehouse.scratch(spark)
    for day in last_two_delivery_dates(archive):
        warehouse.publish(RAW_TABLE, select_delivery(archive, day))
    return warehouse.table(RAW_TABLE)


def run_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table without transformations."""
    return read_table(spark, data_dir, "flight_stats")


def run_publish_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register staging and both marts as non-materialized views and summarize each view."""
    Layers.derived(read_flights(spark, data_dir)).expose()
    return summarize_layers(Layers(*map(spark.table, LAYER_NAMES)))


def run_project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw columns to their staged names, leaving values unchanged."""
    return read_table(spark, data_dir, "flight_stats").withColumnsRenamed(STAGED_NAMES)


def run_valid_period_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that pass staging's valid-period filter."""
    return read_table(spark, data_dir, "flight_stats").filter(has_valid_period())


def run_safe_cast_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged integer columns."""
    return read_flights(spark, data_dir).select(*INTEGER_COLUMNS)


def run_safe_cast_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged floating-point columns."""
    return read_flights(spark, data_dir).select(*MEASURE_COLUMNS).drop(*INTEGER_COLUMNS)


def run_blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged state and region columns, trimmed and with blanks converted to null."""
    return read_flights(spark, data_dir).select(*TRIMMED_COLUMNS)


def run_route_endpoint_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filings that have both airport codes and therefore feed the route mart."""
    return (
        read_flights(spark, data_dir)
        .filter(has_route())
        .select(*FILING_KEYS, PAID_PASSENGERS)
    )


def run_lookup_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read codes and coordinates from the airport file."""
    lines = read_table(spark, data_dir, "airport_lines")
    path = write_lines(lines, make_scratch_path(spark, "airports"))
    return read_airport_file(spark, path).drop("line_no")


def run_drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the airport list to rows that have a code and both coordinates."""
    return filter_complete_airports(read_table(spark, data_dir, "airport_list"))


def run_dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate airports by code, keeping the full row that supplies the coordinates."""
    return deduplicate_airports(read_table(spark, data_dir, "airport_list"))
