"""Read the public airport list, deduplicate it by code, and join its coordinates to routes."""

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.cells import all_non_empty, to_double
from skytally.functions.geo import great_circle_km, is_valid_coordinate
from skytally.operators.aggregates import first_per_key
from skytally.operators.joins import join_role_playing_dimension
from skytally.operators.pinning import checkpoint_with_metrics
from skytally.schema import DESTINATION, ORIGIN
from skytally.sources.delimited import CsvDialect, read_lines
from skytally.sources.tables import read_table

LATITUDE = "latitude_deg"
LONGITUDE = "longitude_deg"
COORDINATE_COLUMNS = ("ident", LATITUDE, LONGITUDE)
ENDPOINT_COORDINATE_COLUMNS = ("origem_lat", "origem_lon", "destino_lat", "destino_lon")

_AIRPORT_CSV_DIALECT = CsvDialect(",")


def parse_airport_lines(lines: DataFrame) -> DataFrame:
    """Parse airport CSV lines into `line_no`, airport code and coordinates.

    Columns are resolved by name from the header. Empty lines and lines with malformed quoting or
    extra fields are dropped; missing fields and unparseable coordinates become null.
    """
    header = lines.orderBy("line_no").first()
    column_names = (
        next(csv.reader([header.line.removeprefix("\N{BYTE ORDER MARK}")]))
        if header
        else []
    )
    missing_columns = [name for name in COORDINATE_COLUMNS if name not in column_names]
    if missing_columns:
        raise ValueError(
            f"The airport file's header lacks {', '.join(missing_columns)}."
        )
    has_header_flag = "is_first" in lines.columns
    is_header = (
        F.col("is_first") if has_header_flag else F.col("line_no") == header.line_no
    )
    valid_lines = lines.filter(
        ~is_header
        & all_non_empty("line")
        & _AIRPORT_CSV_DIALECT.has_fields(1, len(column_names))
    )
    fields = [f"field_{index}" for index in range(len(column_names))]
    ident, latitude, longitude = (
        fields[column_names.index(name)] for name in COORDINATE_COLUMNS
    )
    return _AIRPORT_CSV_DIALECT.parse(
        valid_lines, fields, [ident, latitude, longitude]
    ).select(
        "line_no",
        F.col(ident).alias("ident"),
        to_double(latitude).alias(LATITUDE),
        to_double(longitude).alias(LONGITUDE),
    )


def read_airport_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the airport file or a directory of part files; see `parse_airport_lines`."""
    return parse_airport_lines(read_lines(spark, path))


def filter_complete_airports(airports: DataFrame) -> DataFrame:
    """Keep rows that have an airport code and two coordinates that are neither null nor NaN."""
    return airports.filter(all_non_empty("ident")).dropna(subset=[LATITUDE, LONGITUDE])


def deduplicate_airports(airports: DataFrame) -> DataFrame:
    """Keep the first complete row per code, so an incomplete row never shadows a later one."""
    return first_per_key(filter_complete_airports(airports), ["ident"], "line_no")


def get_airport_coordinates(airports: DataFrame) -> DataFrame:
    """Return one coordinate pair per airport code, leaving out-of-range values unchanged."""
    return deduplicate_airports(airports.select("line_no", *COORDINATE_COLUMNS)).drop(
        "line_no"
    )


def filter_valid_coordinates(coordinates: DataFrame) -> DataFrame:
    """Keep airports whose coordinates are in range and usable in geospatial calculations."""
    return coordinates.filter(is_valid_coordinate(LATITUDE, LONGITUDE))


def with_coordinates(
    routes: DataFrame, coordinates: DataFrame, how: str = "left"
) -> DataFrame:
    """Add `ENDPOINT_COORDINATE_COLUMNS` by exact code; unmatched routes get nulls by default."""
    roles = {
        ORIGIN: ENDPOINT_COORDINATE_COLUMNS[:2],
        DESTINATION: ENDPOINT_COORDINATE_COLUMNS[2:],
    }
    return join_role_playing_dimension(
        routes, coordinates.select(*COORDINATE_COLUMNS), roles, how
    )


def with_direct_distance(routes: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Add `ENDPOINT_COORDINATE_COLUMNS` and `direct_km`; drop routes lacking valid coordinates."""
    geocoded_routes = with_coordinates(
        routes,
        checkpoint_with_metrics(filter_valid_coordinates(coordinates)).for_join(),
        "inner",
    )
    return geocoded_routes.withColumn(
        "direct_km", great_circle_km(*ENDPOINT_COORDINATE_COLUMNS)
    )


def read_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the coordinates from the airport list in `data_dir`."""
    return get_airport_coordinates(read_table(spark, data_dir, "airport_list"))


def run_airport_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the airport file into an airport code and coordinates."""
    return parse_airport_lines(read_table(spark, data_dir, "airport_lines"))


def run_airport_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the airport list to one complete coordinate pair per code."""
    return read_coordinates(spark, data_dir)
