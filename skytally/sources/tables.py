"""Readers for the input tables in a data directory, each stored as `<name>.parquet`."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.schema import DELIVERY_DATE, TABLE_SCHEMAS
from skytally.sources.files import Location

_MIN_REPARTITION_BYTES = 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def needs_repartition(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a single Parquet file that would leave most cores idle.

    Row groups cannot be split across tasks. Inputs with more than a few are not repartitioned.
    """
    location = Location(spark, path)
    if location.is_folder() or location.size() < _MIN_REPARTITION_BYTES:
        return False
    return location.row_groups() <= min(spark.sparkContext.defaultParallelism // 4, 4)


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job.

    Jobs with expensive per-row processing set `spread` to repartition the table across all cores
    when `needs_repartition` is true.
    """
    path = table_path(data_dir, name)
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    if spread and needs_repartition(spark, path):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with `schema` that the optimizer recognises as empty."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def delivery_dates(archive: DataFrame) -> list[date]:
    """Return the archive's distinct delivery dates, oldest first.

    There is at most one per day, so the result is small enough to collect.
    """
    return sorted(
        row[DELIVERY_DATE] for row in archive.select(DELIVERY_DATE).distinct().collect()
    )


def date_array_literal(dates: list[date]) -> Column:
    """Return `dates` as an array literal."""
    return F.lit([day.isoformat() for day in dates]).cast("array<date>")


def next_delivery_date(date_array: Column) -> Column:
    """Return the date after the row's delivery date in `date_array`, or null for the last one."""
    return F.get(
        date_array, F.array_position(date_array, F.col(DELIVERY_DATE)).cast("int")
    )


def select_delivery(archive: DataFrame, delivery_date: date | None) -> DataFrame:
    """Filter to `delivery_date` and drop the date column. Return no rows if the date is None."""
    return archive.filter(F.col(DELIVERY_DATE) == F.lit(delivery_date)).drop(
        DELIVERY_DATE
    )


def last_two_delivery_dates(archive: DataFrame) -> list[date | None]:
    """Return the previous and latest delivery dates, with None for any that does not exist."""
    return [None, None, *delivery_dates(archive)][-2:]
