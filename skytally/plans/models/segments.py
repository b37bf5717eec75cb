"""Route segmentation: clustering by frequency, stage length, aircraft size and load factor."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.measures import finite, is_positive, null_to_zero
from skytally.operators.aggregates import aggregate_by
from skytally.operators.clustering import fit_centroids, nearest_centroid
from skytally.operators.pinning import checkpoint_with_metrics
from skytally.plans.layers.staging import read_flights
from skytally.plans.models.fitted import ModelResult
from skytally.plans.scope import has_route
from skytally.schema import (
    DEPARTURES,
    DISTANCE,
    PAID_PASSENGERS,
    ROUTE_YEAR_KEYS,
    SEATS,
)


def route_segments(flights: DataFrame, num_segments: int = 6) -> ModelResult:
    """Assign each route-year to a segment, and report each segment's size and centroid."""
    is_valid = (
        has_route()
        & is_positive(DEPARTURES, SEATS, DISTANCE)
        & (F.col(PAID_PASSENGERS) >= 0)
    )
    routes = aggregate_by(
        flights.filter(is_valid),
        ROUTE_YEAR_KEYS,
        departures=F.sum(DEPARTURES),
        stage_km=F.sum(DISTANCE) / F.sum(DEPARTURES),
        seats_per_flight=F.sum(SEATS) / F.sum(DEPARTURES),
        occupancy=F.least(F.sum(PAID_PASSENGERS) / F.sum(SEATS), F.lit(1.0)),
    )
    skewed_columns = ("departures", "stage_km", "seats_per_flight")
    features = {f"z_{name}": finite(F.log(name)) for name in skewed_columns} | {
        "z_load": F.col("occupancy")
    }
    feature_stats = {
        name: F.array(F.avg(feature), F.stddev_pop(feature))
        for name, feature in features.items()
    }
    checkpoint = checkpoint_with_metrics(routes, **feature_stats)

    z_scores = {}
    for name, feature in features.items():
        mean, stddev = (round(stat or 0.0, 10) for stat in checkpoint.metrics[name])
        z_scores[name] = null_to_zero(F.try_divide(feature - mean, F.lit(stddev)))
    scaled_routes = checkpoint.frame.withColumns(z_scores)
    centroids = fit_centroids(scaled_routes, list(features), num_segments)

    assignments = scaled_routes.select(
        *routes.columns, nearest_centroid(list(features), centroids).alias("segment")
    )
    report = aggregate_by(
        assignments,
        ["segment"],
        routes=F.count("*"),
        **{name: F.exp(F.avg(F.log(name))) for name in skewed_columns},
        occupancy=F.avg("occupancy"),
    )
    return ModelResult(assignments, report)


def run_route_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster routes into six service segments."""
    return route_segments(read_flights(spark, data_dir)).reported(
        "route_segment_centres"
    )
