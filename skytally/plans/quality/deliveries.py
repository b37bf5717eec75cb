"""Validation of delivered files, to be run before a delivery overwrites the raw table."""

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from skytally.operators.aggregates import aggregate_by
from skytally.plans.layers.loading import DELIVERY_CSV_DIALECT
from skytally.plans.layers.staging import STAGING_TABLE, has_valid_period
from skytally.schema import DELIVERY_DATE, PERIOD_KEYS, RAW_COLUMNS
from skytally.sources.delimited import read_lines
from skytally.sources.tables import read_table
from skytally.sources.warehouse import Warehouse

LINE_KINDS = ("empty", "malformed", "bad_period", "usable")


def classify_line() -> Column:
    """Return the `LINE_KINDS` index of a line that has been split into the raw columns."""
    return (
        F.when(F.col("line") == "", LINE_KINDS.index("empty"))
        .when(~F.col("well_formed"), LINE_KINDS.index("malformed"))
        .when(~has_valid_period(), LINE_KINDS.index("bad_period"))
        .otherwise(LINE_KINDS.index("usable"))
    )


def validate_deliveries(lines: DataFrame) -> DataFrame:
    """Validate each delivery's header, count its data lines by kind, and flag it if it has fewer
    usable lines than the previous delivery, since a full-history snapshot should never shrink.

    All lines are counted in one pass, and the first line is then subtracted from its kind's count.
    """
    classified_lines = DELIVERY_CSV_DIALECT.split(
        lines, RAW_COLUMNS, PERIOD_KEYS
    ).withColumn("kind", classify_line())
    first_line_kind = F.min_by("kind", "line_no")
    counts = {
        f"{name}_lines": F.count_if(F.col("kind") == kind)
        - (first_line_kind == kind).cast("long")
        for kind, name in enumerate(LINE_KINDS)
    }
    report = aggregate_by(
        classified_lines,
        [DELIVERY_DATE],
        header_ok=F.min_by(DELIVERY_CSV_DIALECT.is_header(RAW_COLUMNS), "line_no"),
        line_count=F.count("*") - 1,
        **counts,
    )
    # An unpartitioned window is safe here because there is only one row per delivery.
    previous_count = F.lag("usable_lines", default=0).over(
        Window.orderBy(DELIVERY_DATE)
    )
    return report.withColumn("shrank", F.col("usable_lines") < previous_count)


def validate_file(warehouse: Warehouse, path: str) -> Row:
    """Run the delivery checks on one new file, comparing its usable lines to the staged row count."""
    lines = read_lines(warehouse.spark, path).selectExpr(
        "int(not is_first) as line_no", f"current_date() as {DELIVERY_DATE}", "line"
    )
    staged_count = (
        warehouse.table(STAGING_TABLE).count() if warehouse.exists(STAGING_TABLE) else 0
    )
    report = validate_deliveries(lines).withColumn(
        "shrank", F.col("usable_lines") < staged_count
    )
    result = report.drop(DELIVERY_DATE).first()
    if result is None:
        raise ValueError(f"{path} holds no lines.")
    return result


def run_delivery_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivered file's header, malformed lines, invalid periods and line count."""
    return validate_deliveries(
        read_table(spark, data_dir, "delivery_lines", spread=True)
    )
