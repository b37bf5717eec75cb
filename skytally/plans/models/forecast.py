"""Forecast monthly passengers for each active route, one year ahead.

The model multiplies a route's recent level by its seasonal indices. For robustness to a single
misreported month, the level is a median and the indices are shrunk towards the all-route average.
The result is blended with a seasonal naive forecast (last year repeated), using the weight that
performs best in a backtest on the previous year.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.measures import total
from skytally.functions.periods import is_valid_period
from skytally.operators.aggregates import aggregate_by
from skytally.operators.pinning import checkpoint_with_metrics
from skytally.plans.layers.staging import read_flights
from skytally.plans.models.fitted import ModelResult
from skytally.plans.scope import has_route
from skytally.schema import MONTH, PAID_PASSENGERS, ROUTE_KEYS, YEAR

CUTOFF_YEAR = 2024
MIN_ACTIVE_MONTHS = 6
# Shrinkage weight of the all-route seasonal pattern, in years of a route's own history.
COMMON_PATTERN_YEARS = 3
MODEL_WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)


def _build_monthly_array(sql: str) -> Column:
    """Build an array of monthly aggregates, replacing `{index}` in `sql` with 0 through 11."""
    return F.expr(
        f"array({', '.join(sql.replace('{index}', str(index)) for index in range(12))})"
    )


def _build_route_year_profiles(flights: DataFrame, last_year: int) -> DataFrame:
    """Build each route-year's monthly `values` and, if all are positive, its seasonal `pattern`.

    The pattern is each month's value divided by the year's median, clipped to [0.5, 2].
    """
    monthly_passengers = _build_monthly_array(
        f"coalesce(sum({PAID_PASSENGERS}) filter (where {MONTH} = {{index}} + 1), 0)"
    )
    history = flights.filter(
        has_route() & is_valid_period() & (F.col(YEAR) <= last_year)
    )
    pattern_sql = (
        "transform(values, value -> least(2d, greatest(0.5d, value / middle)))"
    )
    return (
        aggregate_by(history, [*ROUTE_KEYS, YEAR], values=monthly_passengers)
        .selectExpr(
            "*", "sort_array(values)[5] / 2 + sort_array(values)[6] / 2 as middle"
        )
        .selectExpr(
            *ROUTE_KEYS,
            YEAR,
            "values",
            f"if(array_min(values) > 0, {pattern_sql}, null) pattern",
        )
    )


def _build_candidate_forecasts(
    profiles: DataFrame, cutoff_year: int, common_pattern: list[float | None]
) -> DataFrame:
    """Build monthly passenger forecasts for the year after `cutoff_year`.

    Each row holds the `actual`, seasonal naive (`repeated`) and `modelled` values.
    """

    def build_year_values(year: int) -> Column:
        return _build_monthly_array(f"sum(if({YEAR} = {year}, values[{{index}}], 0))")

    is_train_sql = f"{YEAR} <= {cutoff_year} and pattern is not null"
    seasonal_index_exprs = (
        f"(sum(if({is_train_sql}, pattern[{index}], 0)) + {COMMON_PATTERN_YEARS * (prior or 1.0)}d)"
        f" / (count_if({is_train_sql}) + {COMMON_PATTERN_YEARS})"
        for index, prior in enumerate(common_pattern)
    )
    routes = aggregate_by(
        profiles.filter(
            f"({is_train_sql}) or {YEAR} in ({cutoff_year}, {cutoff_year + 1})"
        ),
        ROUTE_KEYS,
        last=build_year_values(cutoff_year),
        next=build_year_values(cutoff_year + 1),
        season=F.expr(f"array({', '.join(seasonal_index_exprs)})"),
    )
    # The level is the median of the seasonally adjusted values for August to December.
    recent_adjusted_sql = (
        "slice(zip_with(last, season, (value, index) -> value / index), 8, 5)"
    )
    return (
        routes.filter(
            f"cardinality(filter(last, value -> value > 0)) >= {MIN_ACTIVE_MONTHS}"
        )
        .selectExpr("*", f"greatest(sort_array({recent_adjusted_sql})[2], 0) as level")
        .selectExpr("*", "posexplode(next) as (index, actual)")
        .selectExpr(
            *ROUTE_KEYS,
            f"bigint(index + 1) as {MONTH}",
            "actual",
            "last[index] as repeated",
            "level * season[index] as modelled",
        )
    )


def _blend_forecasts(weight: float) -> Column:
    return F.expr(
        f"round({weight}d * modelled + {1 - weight}d * greatest(repeated, 0), 3)"
    )


def passenger_forecast(
    flights: DataFrame, cutoff_year: int = CUTOFF_YEAR
) -> ModelResult:
    """Forecast the next year from the history through `cutoff_year`, alongside the actuals."""

    def build_common_pattern(last_year: int) -> Column:
        return _build_monthly_array(
            f"round(avg(if({YEAR} <= {last_year}, pattern[{{index}}], null)), 6)"
        )

    profiles = checkpoint_with_metrics(
        _build_route_year_profiles(flights, cutoff_year + 1),
        trial=build_common_pattern(cutoff_year - 1),
        final=build_common_pattern(cutoff_year),
    )
    backtest = _build_candidate_forecasts(
        profiles.frame, cutoff_year - 1, profiles.metrics["trial"]
    )
    absolute_errors = (
        F.abs(_blend_forecasts(weight) - F.col("actual")) for weight in MODEL_WEIGHTS
    )
    backtest_errors = backtest.agg(
        *(F.round(total(error), 1) for error in absolute_errors)
    ).first()
    _, weight = min(zip(backtest_errors, MODEL_WEIGHTS))

    forecasts = _build_candidate_forecasts(
        profiles.frame, cutoff_year, profiles.metrics["final"]
    )
    forecasts = checkpoint_with_metrics(
        forecasts.withColumn("forecast", _blend_forecasts(weight))
    ).frame
    predictions = forecasts.selectExpr(
        *ROUTE_KEYS,
        f"{cutoff_year + 1}L as {YEAR}",
        MONTH,
        "actual as actual_passengers",
        "forecast",
    )
    report = aggregate_by(
        forecasts,
        [],
        routes=F.count_if(F.col(MONTH) == 1),
        model_weight=F.lit(weight),
        forecast_error=total(F.expr("abs(forecast - actual)")),
        last_year_error=total(F.expr("abs(double(repeated) - actual)")),
    )
    return ModelResult(predictions, report)


def run_passenger_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each active route's monthly passengers for 2025 and compare with the actuals."""
    return passenger_forecast(read_flights(spark, data_dir)).reported(
        "passenger_forecast_errors"
    )
