"""Plausibility checks for measures that cast successfully but have invalid values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.measures import finite, is_finite
from skytally.functions.periods import is_valid_month
from skytally.operators.aggregates import aggregate_by
from skytally.plans.layers.coordinates import with_direct_distance, read_coordinates
from skytally.plans.layers.staging import read_flights
from skytally.plans.scope import has_service, has_distinct_endpoints, has_departures
from skytally.schema import (
    CARRIER,
    DEPARTURES,
    DISTANCE,
    MEASURE_COLUMNS,
    INTEGER_COLUMNS,
    MONTH,
    PAID_PASSENGERS,
    SEATS,
    SERVICE_KEYS,
    YEAR,
)

# Predicates that match invalid rows. NaN and infinity are treated as null, which violates no rule.
MEASURE_RULES = {
    "bad_month": f"{MONTH} not between 1 and 12",
    "negative_figure": f"least({', '.join(MEASURE_COLUMNS)}) < 0",
    "passengers_over_seats": f"{PAID_PASSENGERS} > {SEATS}",
    "rpk_over_ask": "rpk > ask",
    "rtk_over_atk": "rtk > atk",
    "traffic_without_flights": f"{PAID_PASSENGERS} > 0 and {DEPARTURES} = 0",
}


def measure_rule_violations(flights: DataFrame) -> DataFrame:
    """Return the count and share of rows violating each of `MEASURE_RULES`, per carrier and year."""
    finite_measures = {
        name: finite(name) for name in MEASURE_COLUMNS if name not in INTEGER_COLUMNS
    }
    violation_aggs = {
        rule: F.count_if(F.expr(predicate)) for rule, predicate in MEASURE_RULES.items()
    }
    counts = aggregate_by(
        flights.withColumns(finite_measures),
        [YEAR, CARRIER],
        filed=F.count("*"),
        **violation_aggs,
    )
    rule_counts = counts.unpivot(
        [YEAR, CARRIER, "filed"], list(MEASURE_RULES), "rule", "violations"
    )
    share = F.col("violations") / F.col("filed")
    return rule_counts.filter("violations > 0").withColumn("share", share).drop("filed")


def find_distance_mismatches(
    flights: DataFrame, coordinates: DataFrame, tolerance: float = 0.1
) -> DataFrame:
    """Find services whose yearly distance per flight deviates from the great-circle distance.

    A relative error above `tolerance` suggests miles filed as kilometres, a wrong airport code or
    wrong coordinates.
    """
    services = aggregate_by(
        flights.filter(
            has_distinct_endpoints() & has_departures() & is_finite(DISTANCE)
        ),
        [YEAR, *SERVICE_KEYS],
        departures=F.sum(DEPARTURES),
        reported_km=F.sum(DISTANCE) / F.sum(DEPARTURES),
    )
    distances = with_direct_distance(services, coordinates).select(
        *services.columns, "direct_km"
    )
    return distances.filter(
        F.expr("abs(reported_km - direct_km)") > tolerance * F.col("direct_km")
    )


def _median(array_column: str) -> Column:
    """Return the median of each array in a column of sorted arrays."""
    size = f"cardinality({array_column})"
    return F.expr(
        f"({array_column}[({size} - 1) div 2] / 2) + ({array_column}[{size} div 2] / 2)"
    )


def detect_traffic_anomalies(
    flights: DataFrame, threshold: float = 6, min_months: int = 6
) -> DataFrame:
    """Find months more than `threshold` median absolute deviations from their service-year median.

    Medians are used because the outliers being detected, such as misplaced digits, would skew a mean.
    """
    valid_filings = flights.filter(
        has_service() & is_valid_month() & F.isnotnull(PAID_PASSENGERS)
    )
    monthly_totals = aggregate_by(
        valid_filings,
        [*SERVICE_KEYS, YEAR, MONTH],
        paid_passengers=F.sum(PAID_PASSENGERS),
    )
    # Collecting into an array is safe because each series has at most twelve values.
    series = aggregate_by(
        monthly_totals,
        [*SERVICE_KEYS, YEAR],
        months=F.collect_list(F.struct(MONTH, "paid_passengers")),
    )
    median = F.col("median_passengers")
    months_with_stats = (
        series.filter(F.cardinality("months") >= min_months)
        .withColumn("levels", F.sort_array("months.paid_passengers"))
        .withColumn("median_passengers", _median("levels"))
        .withColumn(
            "gaps",
            F.sort_array(F.transform("levels", lambda paid: F.abs(paid - median))),
        )
        .withColumn("median_deviation", _median("gaps"))
        .select(*SERVICE_KEYS, YEAR, F.inline("months"), median, "median_deviation")
    )
    deviation = F.col("paid_passengers") - median
    mad = F.col("median_deviation")
    outliers = months_with_stats.filter(
        (mad > 0) & (F.abs(deviation) > threshold * mad)
    )
    return outliers.withColumn("score", deviation / mad)


def run_measure_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid or inconsistent measures per carrier and year."""
    return measure_rule_violations(read_flights(spark, data_dir, spread=True))


def run_distance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag reported distances that deviate from the great-circle distance between the airports."""
    return find_distance_mismatches(
        read_flights(spark, data_dir), read_coordinates(spark, data_dir)
    )


def run_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag monthly passenger counts that are outliers for their carrier, route and year."""
    return detect_traffic_anomalies(read_flights(spark, data_dir))
