"""Build the staging layer by casting and cleaning the all-string raw table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.cells import blank_to_null_sql, double_sql, integer_sql
from skytally.schema import (
    MEASURE_COLUMNS,
    INTEGER_COLUMNS,
    MONTH,
    STAGED_NAMES,
    TRIMMED_COLUMNS,
    YEAR,
)
from skytally.sources.tables import read_table
from skytally.sources.warehouse import Warehouse

STAGING_TABLE = "staged_flights"


def _build_staging_sql(raw_name: str) -> str:
    staged_name = STAGED_NAMES.get(raw_name, raw_name)
    if staged_name in INTEGER_COLUMNS:
        sql = integer_sql(raw_name)
    elif staged_name in MEASURE_COLUMNS:
        sql = double_sql(raw_name)
    elif staged_name in TRIMMED_COLUMNS:
        sql = blank_to_null_sql(raw_name)
    else:
        sql = f"`{raw_name}`"
    return f"{sql} as `{staged_name}`"


def has_valid_period() -> Column:
    """Check whether a raw row's year and month can both be cast to integers.

    Checking the cast value rather than the raw string catches repeated headers, blank rows and
    trailer records alike.
    """
    return F.expr(
        f"{integer_sql(YEAR)} is not null and {integer_sql(MONTH)} is not null"
    )


def convert_raw_columns(raw_df: DataFrame) -> DataFrame:
    """Rename, cast and clean the raw columns of every row; other columns pass through."""
    return raw_df.selectExpr(*map(_build_staging_sql, raw_df.columns))


def stage(raw_df: DataFrame) -> DataFrame:
    """Convert the rows that have a parseable year and month, from a batch or streaming DataFrame.

    No other filter is applied: duplicates and invalid values, such as month 13, are kept.
    """
    return convert_raw_columns(raw_df.filter(has_valid_period()))


def read_flights(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    """Stage the current delivery on the fly, so that a job converts only the columns it uses."""
    return stage(read_table(spark, data_dir, "flight_stats", spread))


def run_staged_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the typed staging layer, without header and blank rows."""
    flights = read_flights(spark, data_dir, spread=True)
    return Warehouse.scratch(spark).publish(STAGING_TABLE, flights)
