"""Impute fuel consumption where carriers do not report it.

Log litres per kilometre is modelled as a quadratic function of log stage length and log aircraft
size. The model is fitted twice; the second fit excludes the outliers from the first, which are
treated as misreported.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.measures import is_positive, total
from skytally.operators.aggregates import aggregate_by
from skytally.operators.pinning import checkpoint_with_metrics
from skytally.plans.layers.staging import read_flights
from skytally.plans.models.fitted import ModelResult, linear_score
from skytally.schema import (
    CARRIER,
    DEPARTURES,
    DISTANCE,
    FUEL,
    MONTH,
    PERIOD_KEYS,
    ROUTE_KEYS,
)

TEST_MONTHS = (4, 8, 12)
# Rows whose first-fit residual exceeds this multiple of the RMSE are excluded from the second fit.
OUTLIER_RMSE_MULTIPLIER = 3
# Cap on the exponent, so that exp() does not overflow a double.
_MAX_EXPONENT = 709.0

# Log features are centred on a typical flight and clipped to realistic ranges, so that a
# misreported distance or payload cannot produce extreme quadratic terms.
_LOG_STAGE_LENGTH_SQL = (
    f"ln(greatest(20, least(20000, {DISTANCE} / {DEPARTURES})) / 1000)"
)
_LOG_AIRCRAFT_SIZE_SQL = (
    f"ln(greatest(100, least(300000, payload / {DEPARTURES})) / 10000)"
)
_FEATURES = {
    "stage": _LOG_STAGE_LENGTH_SQL,
    "size": _LOG_AIRCRAFT_SIZE_SQL,
    "stage_squared": f"pow({_LOG_STAGE_LENGTH_SQL}, 2)",
    "size_squared": f"pow({_LOG_AIRCRAFT_SIZE_SQL}, 2)",
    "stage_by_size": f"{_LOG_STAGE_LENGTH_SQL} * {_LOG_AIRCRAFT_SIZE_SQL}",
}


def _fit_fuel_rate_model(train_df: DataFrame) -> tuple[Column, float]:
    """Fit log litres per kilometre, and return the prediction expression and training RMSE."""
    assembled_df = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(train_df)
    # Slight regularization keeps the normal equations solvable when the features do not vary.
    model = LinearRegression(labelCol="rate", solver="normal", regParam=1e-8).fit(
        assembled_df
    )
    return linear_score(model, _FEATURES), model.summary.rootMeanSquaredError


def fuel_imputation(flights: DataFrame) -> ModelResult:
    """Estimate fuel for every row of operated flights, training on reports outside `TEST_MONTHS`.

    Predicted rates are clipped to the training range. Without training data, all estimates are 0.
    """
    reported_litres = F.col("reported_litres")
    split = F.when(reported_litres.isNull(), "impute").when(
        F.col(MONTH).isin(*TEST_MONTHS), "test"
    )
    operated_flights = (
        flights.filter(is_positive(DEPARTURES, DISTANCE, "payload"))
        .withColumn("reported_litres", F.when(is_positive(FUEL), F.col(FUEL)))
        .withColumn("split", split.otherwise("train"))
        .select(
            CARRIER,
            *PERIOD_KEYS,
            *ROUTE_KEYS,
            DEPARTURES,
            DISTANCE,
            "payload",
            "split",
            reported_litres,
        )
    )
    is_train = F.col("split") == "train"
    log_rate = F.log(reported_litres) - F.log(DISTANCE)
    checkpoint = checkpoint_with_metrics(
        operated_flights,
        flat_rate=F.try_divide(
            total(reported_litres, is_train), total(DISTANCE, is_train)
        ),
        lowest=F.min(F.when(is_train, log_rate)),
        highest=F.max(F.when(is_train, log_rate)),
    )
    features_df = checkpoint.frame.withColumns(
        {name: F.expr(sql) for name, sql in _FEATURES.items()}
    )

    min_log_rate, max_log_rate = (
        checkpoint.metrics[bound] or 0.0 for bound in ("lowest", "highest")
    )
    fitted_log_rate = F.lit(min_log_rate)
    if max_log_rate - min_log_rate > 1e-9:
        train_df = features_df.filter(is_train).withColumn("rate", log_rate)
        fitted_log_rate, rmse = _fit_fuel_rate_model(train_df)
        fitted_log_rate, _ = _fit_fuel_rate_model(
            train_df.filter(
                F.abs(log_rate - fitted_log_rate)
                <= OUTLIER_RMSE_MULTIPLIER * rmse + 1e-4
            )
        )
    log_litres = F.greatest(
        F.lit(min_log_rate), F.least(F.lit(max_log_rate), fitted_log_rate)
    ) + F.log(DISTANCE)
    has_training_data = checkpoint.metrics["lowest"] is not None
    estimate = (
        F.exp(F.least(log_litres, F.lit(_MAX_EXPONENT)))
        if has_training_data
        else F.lit(0.0)
    )
    predictions = features_df.select(
        *operated_flights.columns, estimate.alias("estimated_litres")
    )

    def median_relative_error(litres: Column) -> Column:
        return F.percentile_approx(
            F.abs(litres - reported_litres) / reported_litres, 0.5
        )

    report = aggregate_by(
        predictions.filter("split = 'test'"),
        [],
        test_rows=F.count("*"),
        model_error=median_relative_error(F.col("estimated_litres")),
        flat_rate_error=median_relative_error(
            F.col(DISTANCE) * F.lit(checkpoint.metrics["flat_rate"])
        ),
    )
    return ModelResult(predictions, report)


def run_fuel_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute unreported fuel consumption, so that totals can cover all flights."""
    return fuel_imputation(read_flights(spark, data_dir)).reported(
        "fuel_imputation_errors"
    )
