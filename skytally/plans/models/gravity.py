"""A gravity model of route demand, fitted for each year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.aggregates import aggregate_by, with_group_totals
from skytally.operators.pinning import checkpoint_with_metrics
from skytally.operators.regression import fit_least_squares
from skytally.plans.layers.coordinates import with_direct_distance, read_coordinates
from skytally.plans.layers.staging import read_flights
from skytally.plans.models.fitted import ModelResult
from skytally.schema import DESTINATION, ORIGIN, PAID_PASSENGERS, ROUTE_YEAR_KEYS, YEAR

_FEATURE_COLUMNS = ("origin_size", "destination_size", "distance_km")


def gravity_demand_model(
    flights: DataFrame, coordinates: DataFrame, min_routes: int = 10
) -> ModelResult:
    """Compare each route's passengers with the demand predicted from airport sizes and distance.

    The regression is log-log, so the reported slopes are elasticities.
    """
    routes = aggregate_by(
        flights, ROUTE_YEAR_KEYS, paid_passengers=F.sum(PAID_PASSENGERS)
    )
    valid_routes = with_direct_distance(routes, coordinates).filter(
        "paid_passengers > 0 and direct_km >= 1"
    )
    valid_routes = valid_routes.selectExpr(*routes.columns, "direct_km as distance_km")
    airport_size = F.sum("paid_passengers")
    routes_with_sizes = with_group_totals(
        checkpoint_with_metrics(valid_routes), [YEAR, ORIGIN], origin_size=airport_size
    )
    routes_with_sizes = with_group_totals(
        routes_with_sizes, [YEAR, DESTINATION], destination_size=airport_size
    )

    features = {f"log_{name}": F.log(name) for name in _FEATURE_COLUMNS}
    observations = checkpoint_with_metrics(routes_with_sizes.frame).frame.withColumns(
        features | {"demand": F.log("paid_passengers")}
    )
    yearly_fits = fit_least_squares(observations, [YEAR], list(features), "demand")
    yearly_fits = checkpoint_with_metrics(
        yearly_fits.filter(F.col("observations") >= min_routes)
    )
    expected = F.exp(
        F.expr(" + ".join(["intercept", *(f"{f} * {f}_slope" for f in features)]))
    )
    predictions = observations.join(yearly_fits.for_join(), YEAR).select(
        *valid_routes.columns,
        expected.alias("expected_passengers"),
        (F.col("paid_passengers") / expected).alias("demand_ratio"),
    )
    return ModelResult(predictions, yearly_fits.frame)


def run_gravity_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes whose traffic is far above or below what airport size and distance predict."""
    result = gravity_demand_model(
        read_flights(spark, data_dir), read_coordinates(spark, data_dir)
    )
    return result.reported("gravity_coefficients")
