"""Traffic decline, recovery year and estimated passenger losses after the base year."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.measures import total
from skytally.functions.periods import FIRST_YEAR
from skytally.operators.aggregates import aggregate_by
from skytally.plans.layers.staging import read_flights
from skytally.plans.scope import BASE_YEAR, has_route
from skytally.schema import ORIGIN, PAID_PASSENGERS, ROUTE_KEYS, YEAR


def _sum_paid_passengers_for_year(year: int) -> Column:
    return total(PAID_PASSENGERS, F.col(YEAR) == year)


def compute_traffic_recovery(
    flights: DataFrame, base_year: int = BASE_YEAR
) -> DataFrame:
    """Compute each route's decline in the year after `base_year` and its first year of recovery.

    A null destination marks the subtotal for the origin.
    """
    yearly = (
        flights.filter(has_route() & (F.col(YEAR) >= base_year))
        .groupingSets([[*ROUTE_KEYS, YEAR], [ORIGIN, YEAR]], *ROUTE_KEYS, YEAR)
        .agg(total(PAID_PASSENGERS).alias(PAID_PASSENGERS))
    )
    # Each window partition holds only one row per year.
    baseline = F.max(F.when(F.col(YEAR) == base_year, F.col(PAID_PASSENGERS))).over(
        Window.partitionBy(*ROUTE_KEYS)
    )
    is_recovered = (F.col(YEAR) > base_year) & (
        F.col(PAID_PASSENGERS) >= F.col("base_passengers")
    )
    return aggregate_by(
        yearly.withColumn("base_passengers", baseline).filter("base_passengers > 0"),
        [*ROUTE_KEYS, "base_passengers"],
        crisis_passengers=_sum_paid_passengers_for_year(base_year + 1),
        crisis_ratio=_sum_paid_passengers_for_year(base_year + 1)
        / F.col("base_passengers"),
        recovery_year=F.min(F.when(is_recovered, F.col(YEAR))),
    )


def estimate_lost_traffic(
    flights: DataFrame,
    first_year: int = FIRST_YEAR,
    base_year: int = BASE_YEAR,
    horizon: int = 5,
) -> DataFrame:
    """Estimate each origin's shortfall from its linear trend for `horizon` years after `base_year`.

    All origins are fitted over the same years and missing years count as 0, so the least-squares
    fit reduces to two sums and needs only one aggregation.
    """
    trend_years = range(first_year, base_year + 1)
    forecast_years = range(base_year + 1, base_year + horizon + 1)
    mean_year = (first_year + base_year) / 2
    sum_of_squares = sum((year - mean_year) ** 2 for year in trend_years)
    is_trend_year = F.col(YEAR) <= base_year
    actuals = (
        F.struct(
            F.lit(year).cast("long").alias(YEAR),
            _sum_paid_passengers_for_year(year).alias("actual_passengers"),
        )
        for year in forecast_years
    )
    origin_trends = aggregate_by(
        flights.filter(has_route() & F.col(YEAR).isin(*trend_years, *forecast_years)),
        [ORIGIN],
        base=_sum_paid_passengers_for_year(base_year),
        level=total(PAID_PASSENGERS, is_trend_year) / len(trend_years),
        slope=total((F.col(YEAR) - mean_year) * F.col(PAID_PASSENGERS), is_trend_year)
        / sum_of_squares,
        actuals=F.array(*actuals),
    )
    expected = F.greatest(
        F.col("level") + F.col("slope") * (F.col(YEAR) - mean_year), F.lit(0.0)
    )
    shortfall = expected - F.col("actual_passengers")
    cumulative_window = Window.partitionBy(ORIGIN).orderBy(YEAR)
    return (
        origin_trends.filter("base > 0")
        .select("*", F.inline("actuals"))
        .select(
            ORIGIN,
            YEAR,
            "actual_passengers",
            expected.alias("expected_passengers"),
            shortfall.alias("shortfall"),
        )
        .withColumn("cumulative_shortfall", F.sum("shortfall").over(cumulative_window))
    )


def run_traffic_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 2020 decline per route and airport, and the year each regained its 2019 level."""
    return compute_traffic_recovery(read_flights(spark, data_dir))


def run_lost_traffic_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the passengers each airport lost from 2020 to 2024 against its earlier trend."""
    return estimate_lost_traffic(read_flights(spark, data_dir))
