"""The airport dimension, and fuzzy matching for airports missing from the public airport list."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.cells import all_non_empty
from skytally.functions.measures import total
from skytally.functions.rows import explode_rows
from skytally.operators.aggregates import aggregate_by
from skytally.operators.fuzzy import find_nearest_texts
from skytally.operators.pinning import checkpoint_with_metrics
from skytally.plans.layers.coordinates import deduplicate_airports, read_coordinates
from skytally.plans.layers.staging import read_flights
from skytally.schema import (
    AIRPORT_ATTRIBUTES,
    DESTINATION,
    ENDPOINTS,
    MONTH,
    ORIGIN,
    PAID_PASSENGERS,
    PERIOD_KEYS,
    YEAR,
)
from skytally.sources.tables import read_table
from skytally.sources.warehouse import Warehouse

AIRPORT_TABLE = "airport_dimension"
DESCRIPTIVE_ATTRIBUTES = AIRPORT_ATTRIBUTES[1:]


def summarize_airports(
    flights: DataFrame, attributes: Sequence[str] = DESCRIPTIVE_ATTRIBUTES
) -> DataFrame:
    """Return each airport code's current `attributes`, `spellings` count, year range and paid passengers.

    An attribute's current value is its most frequent value in the latest period where it is non-empty.
    """

    def build_endpoint_exprs(endpoint: str, paid_expr: str) -> dict[str, str]:
        return {
            name: f"aeroporto_{endpoint}_{name}" for name in ("sigla", *attributes)
        } | {"paid": paid_expr}

    # When origin equals destination the airport appears twice, so count its passengers only once.
    paid_exprs = (
        PAID_PASSENGERS,
        f"if({ORIGIN} = {DESTINATION}, null, {PAID_PASSENGERS})",
    )
    exploded_endpoints = explode_rows(*map(build_endpoint_exprs, ENDPOINTS, paid_exprs))
    endpoint_rows = flights.select(*PERIOD_KEYS, exploded_endpoints).filter(
        all_non_empty("sigla")
    )
    group_keys = ["sigla", *PERIOD_KEYS, *attributes]
    value_counts = aggregate_by(
        endpoint_rows, group_keys, n=F.count("*"), paid=F.sum("paid")
    )
    value_counts = aggregate_by(
        value_counts.unpivot(
            ["sigla", *PERIOD_KEYS, "n", "paid"], list(attributes), "attribute", "value"
        ),
        ["sigla", "attribute", "value", *PERIOD_KEYS],
        n=F.sum("n"),
        paid=F.sum("paid"),
    )

    def when_populated(attribute: str, value: Column) -> Column:
        return F.when((F.col("attribute") == attribute) & all_non_empty("value"), value)

    # Bitwise negation reverses the order of any 64-bit integer without overflowing.
    latest_first = F.struct(
        F.bitwise_not(YEAR), F.bitwise_not(MONTH), -F.col("n"), "value"
    )
    return aggregate_by(
        value_counts,
        ["sigla"],
        **{
            name: F.min_by("value", when_populated(name, latest_first))
            for name in attributes
        },
        spellings=F.count_distinct(when_populated("nome", F.col("value"))),
        first_year=F.min(YEAR),
        last_year=F.max(YEAR),
        paid_passengers=total("paid", F.col("attribute") == attributes[0]),
    )


def airport_dimension(flights: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Return each airport's current name and location, with coordinates where available."""
    airports = summarize_airports(flights).drop("paid_passengers")
    return airports.join(
        coordinates.withColumnRenamed("ident", "sigla"), "sigla", "left"
    )


def match_unlocated_airports(
    flights: DataFrame, airport_list: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return airports without coordinates, their traffic and their closest match in the airport list.
    Names are matched to municipalities by case-insensitive edit distance; ties go to the earliest line.
    """
    reference = checkpoint_with_metrics(
        deduplicate_airports(airport_list).select("ident", "line_no", "municipality")
    )
    airports = summarize_airports(flights, ["nome"]).select(
        "sigla", "nome", "paid_passengers"
    )
    missing = airports.join(
        reference.for_join().selectExpr("ident as sigla"), "sigla", "left_anti"
    )
    missing = checkpoint_with_metrics(missing.withColumn("text", F.lower("nome"))).frame
    candidates = reference.frame.filter(all_non_empty("municipality")).selectExpr(
        "lower(municipality) as text", "ident as id", "line_no as priority"
    )
    matched = missing.join(
        find_nearest_texts(missing, candidates, max_edits), "text", "left"
    )
    return matched.selectExpr(
        *airports.columns, "id as match_ident", "distance as match_distance"
    )


def run_airport_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per airport with its current name, location and coordinates."""
    airports = airport_dimension(
        read_flights(spark, data_dir), read_coordinates(spark, data_dir)
    )
    return Warehouse.scratch(spark).publish(AIRPORT_TABLE, airports)


def run_unlocated_airport_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the airports missing from the map, each with its best fuzzy match by municipality."""
    airport_list = read_table(spark, data_dir, "airport_list")
    return match_unlocated_airports(read_flights(spark, data_dir), airport_list)
