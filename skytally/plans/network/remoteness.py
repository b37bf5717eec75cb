"""Airport remoteness: distance from the busiest hub and to the nearest served airport."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.measures import is_positive
from skytally.functions.periods import next_year
from skytally.operators.aggregates import aggregate_by
from skytally.operators.graph.paths import shortest_paths
from skytally.operators.nearest import find_nearest_points
from skytally.operators.pinning import checkpoint_with_metrics
from skytally.plans.layers.coordinates import filter_valid_coordinates, read_coordinates
from skytally.plans.layers.staging import read_flights
from skytally.plans.network.structure import flown_links
from skytally.plans.scope import has_departures
from skytally.schema import DEPARTURES, DISTANCE, ORIGIN, YEAR


def compute_hub_shortest_paths(flights: DataFrame) -> DataFrame:
    """Compute the minimum legs and minimum kilometres from each year's busiest origin to each airport."""
    edges = aggregate_by(
        flown_links(flights).filter(is_positive(DISTANCE)),
        [YEAR, "src", "dst"],
        departures=F.sum(DEPARTURES),
        km=F.sum(DISTANCE) / F.sum(DEPARTURES),
    )
    edges = checkpoint_with_metrics(edges.withColumn("legs", F.lit(1.0)))
    origins = aggregate_by(edges.frame, [YEAR, "src"], departures=F.sum("departures"))
    busiest_origin = F.min_by("src", F.struct(-F.col("departures"), "src"))
    hubs = checkpoint_with_metrics(aggregate_by(origins, [YEAR], start=busiest_origin))
    paths = shortest_paths(edges, hubs, [YEAR], ["legs", "km"]).join(
        hubs.for_join(), YEAR
    )
    return paths.selectExpr(
        YEAR,
        "node as airport",
        "start as hub",
        "bigint(least_legs) as legs",
        "least_km as km",
    )


def find_nearest_served_airport(
    flights: DataFrame, coordinates: DataFrame
) -> DataFrame:
    """Find the nearest served airport for each geocoded airport that lost all departures in a year."""
    origins = (
        flights.filter(has_departures())
        .select(YEAR, F.col(ORIGIN).alias("id"))
        .distinct()
    )
    served = checkpoint_with_metrics(
        origins.join(
            filter_valid_coordinates(coordinates).toDF("id", "lat", "lon"), "id"
        )
    )
    previously_served = served.frame.withColumn(YEAR, next_year())
    unserved = previously_served.join(
        served.for_join().select(YEAR, "id"), [YEAR, "id"], "left_anti"
    )
    return find_nearest_points(unserved, served.frame, [YEAR]).withColumnRenamed(
        "id", "airport"
    )


def run_hub_shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest path lengths from each year's busiest hub to every airport."""
    return compute_hub_shortest_paths(read_flights(spark, data_dir))


def run_nearest_served_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest served airport for airports that lost all flights in a year."""
    return find_nearest_served_airport(
        read_flights(spark, data_dir), read_coordinates(spark, data_dir)
    )
