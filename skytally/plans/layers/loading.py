"""Load delivery files. Each contains the full history, so it overwrites the raw table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skytally.schema import RAW_COLUMNS
from skytally.session import run_concurrently, make_scratch_path
from skytally.sources.delimited import CsvDialect, read_lines, write_lines
from skytally.sources.files import Location
from skytally.sources.tables import delivery_dates, select_delivery, read_table
from skytally.sources.warehouse import Warehouse

RAW_TABLE = "raw_flights"
MALFORMED_LINES_TABLE = "unloaded_lines"
DELIVERY_CSV_DIALECT = CsvDialect(";")


def _read_data_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_lines(spark, path).filter("not is_first").select("line")


def read_delivery(spark: SparkSession, path: str) -> DataFrame:
    """Read a delivery file as raw rows, with all 38 columns as strings.

    The header line is skipped. Only lines with exactly 38 well-formed fields are kept.
    """
    is_well_formed = DELIVERY_CSV_DIALECT.has_fields(len(RAW_COLUMNS), len(RAW_COLUMNS))
    lines = _read_data_lines(spark, path).filter(is_well_formed)
    return DELIVERY_CSV_DIALECT.parse(lines, RAW_COLUMNS).drop("line")


def load_delivery(
    warehouse: Warehouse, path: str, label: str | None = None
) -> DataFrame:
    """Overwrite the raw table with the rows that `read_delivery` accepts at `path`, and return it.

    Rejected lines are quarantined in `MALFORMED_LINES_TABLE` in the same pass. The raw table is
    swapped in last, so a failure at any point leaves the previous version in place. The load is
    skipped only if both `label` and the file are unchanged since the last load.
    """
    classified_lines = DELIVERY_CSV_DIALECT.split(
        _read_data_lines(warehouse.spark, path), RAW_COLUMNS
    ).selectExpr(
        *RAW_COLUMNS,
        "if(well_formed, null, line) as line",
        "case when well_formed then null when line = '' then 'empty' else 'malformed' end reason",
        f"if(well_formed, '{RAW_TABLE}', '{MALFORMED_LINES_TABLE}') as table",
    )
    label = label and f"{label} {Location(warehouse.spark, path).stamp()}"
    columns_by_table = {
        MALFORMED_LINES_TABLE: ["line", "reason"],
        RAW_TABLE: RAW_COLUMNS,
    }
    warehouse.publish_parts(classified_lines, "table", columns_by_table, label)
    return warehouse.table(RAW_TABLE)


def restore_delivery(archived_lines: DataFrame, delivery_date: date | None) -> str:
    """Write one archived delivery to a scratch directory as text, and return its path."""
    output_dir = make_scratch_path(archived_lines.sparkSession, "delivery")
    return write_lines(select_delivery(archived_lines, delivery_date), output_dir)


def run_raw_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every archived delivery in order, each overwriting the all-string raw table."""
    lines = read_table(spark, data_dir, "delivery_lines")
    days = delivery_dates(lines) or [None]
    paths = run_concurrently(
        spark, *(lambda day=day: restore_delivery(lines, day) for day in days)
    )
    warehouse = Warehouse.scratch(spark)
    for day, path in zip(days, paths):
        load_delivery(warehouse, path, label=str(day))
    return warehouse.table(RAW_TABLE)
