"""Monthly passenger time series for routes and airports.

Each window partition holds one series of monthly totals, so it has at most one row per month.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.measures import total
from skytally.functions.periods import (
    is_valid_period,
    is_valid_month,
    month_number,
    month_of,
    year_of,
)
from skytally.operators.aggregates import aggregate_by
from skytally.plans.layers.staging import read_flights
from skytally.plans.scope import BASE_YEAR, has_route
from skytally.schema import (
    MONTH,
    ORIGIN,
    PAID_PASSENGERS,
    PERIOD_KEYS,
    ROUTE_KEYS,
    YEAR,
)


def route_months(flights: DataFrame, period_filter: Column) -> DataFrame:
    """Sum `paid_passengers` by directed route and month over rows matching `period_filter`."""
    route_flights = flights.filter(has_route() & period_filter)
    return aggregate_by(
        route_flights,
        [*ROUTE_KEYS, *PERIOD_KEYS],
        paid_passengers=total(PAID_PASSENGERS),
    )


def route_year_over_year(flights: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Compare each route-month with the same month exactly a year earlier and in the base year."""
    same_month_window = Window.partitionBy(*ROUTE_KEYS, MONTH).orderBy(YEAR)
    all_years_window = same_month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    paid = F.col("paid_passengers")
    with_baselines = route_months(flights, is_valid_period()).withColumns(
        {
            "year_before": F.max(paid).over(same_month_window.rangeBetween(-1, -1)),
            "base_year": F.max(F.when(F.col(YEAR) == base_year, paid)).over(
                all_years_window
            ),
        }
    )
    return with_baselines.withColumns(
        {
            "ratio_to_previous": F.try_divide(paid, "year_before"),
            "ratio_to_base": F.try_divide(paid, "base_year"),
        }
    )


def airport_rolling_year(flights: DataFrame) -> DataFrame:
    """Build a gap-filled monthly series per origin with trailing 12-month and year-to-date sums."""
    valid_flights = flights.filter(has_route() & is_valid_period())
    monthly_totals = aggregate_by(
        valid_flights,
        [ORIGIN, month_number().alias("reported")],
        paid=total(PAID_PASSENGERS),
    )
    next_reported_month = F.lead("reported").over(
        Window.partitionBy(ORIGIN).orderBy("reported")
    )
    # Fill gaps by generating a row for each missing month before the next reported month.
    series = monthly_totals.withColumn("following", next_reported_month).selectExpr(
        "*", "explode(sequence(reported, coalesce(following - 1, reported))) as month"
    )
    month = F.col("month")
    paid = F.expr("if(month = reported, paid, 0)")
    trailing_year_window = (
        Window.partitionBy(ORIGIN).orderBy(month).rangeBetween(-11, 0)
    )
    year_to_date_window = Window.partitionBy(ORIGIN, year_of(month)).orderBy(month)
    return series.select(
        ORIGIN,
        year_of(month).alias(YEAR),
        month_of(month).alias(MONTH),
        paid.alias("paid_passengers"),
        F.sum(paid).over(trailing_year_window).alias("trailing_year"),
        F.sum(paid).over(year_to_date_window).alias("year_to_date"),
    )


def compute_route_seasonality(flights: DataFrame) -> DataFrame:
    """Compute each calendar month's seasonal index relative to the route's monthly average.

    Only years with paid passengers in all 12 months are included.
    """
    active_months = route_months(flights, is_valid_month()).filter(
        "paid_passengers > 0"
    )
    route_year_window = Window.partitionBy(*ROUTE_KEYS, YEAR)
    ratios = active_months.withColumns(
        {
            "months": F.count("*").over(route_year_window),
            "ratio": F.col("paid_passengers")
            / F.avg("paid_passengers").over(route_year_window),
        }
    )
    return aggregate_by(
        ratios.filter("months = 12"),
        [*ROUTE_KEYS, MONTH],
        full_years=F.count("*"),
        seasonal_index=F.avg("ratio"),
    )


def run_route_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's monthly passengers with the previous year and with 2019."""
    return route_year_over_year(read_flights(spark, data_dir))


def run_airport_rolling_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly series per airport with trailing-year and year-to-date totals."""
    return airport_rolling_year(read_flights(spark, data_dir))


def run_route_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly seasonal indices for each route."""
    return compute_route_seasonality(read_flights(spark, data_dir))
