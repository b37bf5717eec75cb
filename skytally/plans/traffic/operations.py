"""Operating ratios, cargo lanes, load factors and growth decomposition."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.cells import all_non_empty
from skytally.functions.measures import (
    finite,
    is_finite,
    is_positive,
    null_to_zero,
    paired_ratio,
    total,
)
from skytally.functions.periods import is_valid_period
from skytally.operators.aggregates import aggregate_by
from skytally.operators.ranking import top_n_per_group, weighted_median
from skytally.plans.layers.staging import read_flights
from skytally.plans.scope import has_route
from skytally.schema import (
    CARGO,
    CARRIER,
    DEPARTURES,
    DISTANCE,
    FUEL,
    ROUTE_KEYS,
    ROUTE_YEAR_KEYS,
    SEATS,
    YEAR,
)

# Each operating ratio's numerator and denominator.
OPERATING_RATIOS = {
    "load_factor": ("rpk", "ask"),
    "weight_load_factor": ("rtk", "atk"),
    "stage_km": (DISTANCE, DEPARTURES),
    "seats_per_flight": (SEATS, DEPARTURES),
    "speed_kmh": (DISTANCE, "horas_voadas"),
    "litres_per_rtk": (FUEL, "rtk"),
}

# RPK = departures * mean stage length * seats per flight * load factor.
GROWTH_FACTORS = {
    "from_departures": DEPARTURES,
    "from_stage_length": f"{DISTANCE} / {DEPARTURES}",
    "from_aircraft_size": f"ask / {DISTANCE}",
    "from_load_factor": "rpk / ask",
}

# The lower bounds of the stage-length bands.
DISTANCE_BANDS_KM = (0, 250, 500, 1000, 2000, 4000, 8000)


def carrier_efficiency(flights: DataFrame) -> DataFrame:
    """Compute `OPERATING_RATIOS` per carrier and year, each over rows that have both operands."""
    ratios = {
        name: paired_ratio(*operands) for name, operands in OPERATING_RATIOS.items()
    }
    return aggregate_by(
        flights, [YEAR, CARRIER], departures=total(DEPARTURES), **ratios
    )


def select_top_cargo_lanes(flights: DataFrame, limit: int = 150) -> DataFrame:
    """Return each year's top routes by freight and mail weight, with freighter (no seats) share."""
    paid_kg, free_kg, mail_kg = (
        null_to_zero(finite(name)) for name in (CARGO, "carga_gratis_kg", "correio_kg")
    )
    lanes = aggregate_by(
        flights.filter(has_route()).withColumn("weight", paid_kg + free_kg + mail_kg),
        ROUTE_YEAR_KEYS,
        weight_kg=F.sum("weight"),
        mail_kg=F.sum(mail_kg),
        freighter_share=F.try_divide(
            total("weight", F.col(SEATS) == 0), F.sum("weight")
        ),
    )
    order_by = [F.desc("weight_kg"), *ROUTE_KEYS]
    top_lanes = top_n_per_group(
        lanes.filter("weight_kg > 0"), [YEAR], order_by, limit, "lane_rank"
    )
    return top_lanes.select(
        *ROUTE_YEAR_KEYS, "lane_rank", "weight_kg", "mail_kg", "freighter_share"
    )


def compute_load_factor_by_distance(flights: DataFrame) -> DataFrame:
    """Compute overall and median load factors per year and stage-length band.

    The median is exact and weighted by departures.
    """
    is_valid = (
        is_positive(DEPARTURES, DISTANCE, "ask")
        & is_finite("rpk")
        & (F.col("rpk") >= 0)
    )
    stage_km = F.try_divide(DISTANCE, DEPARTURES)
    band = F.greatest(
        *(F.when(stage_km >= bound, bound) for bound in DISTANCE_BANDS_KM)
    ).cast("long")
    binned = flights.filter(is_valid).withColumns(
        {"band_km": band, "load": F.try_divide("rpk", "ask")}
    )
    band_stats = weighted_median(
        binned, [YEAR, "band_km"], "load", DEPARTURES, also_sum=["ask", "rpk"]
    )
    return band_stats.selectExpr(
        YEAR,
        "band_km",
        f"{DEPARTURES} departures",
        "rpk / ask load_factor",
        "median median_load",
    )


def decompose_growth(flights: DataFrame) -> DataFrame:
    """Decompose each carrier's year-over-year change in passenger-kilometres (RPK) by factor.

    RPK is the product of the four `GROWTH_FACTORS`. Each factor's log change is weighted by the
    logarithmic mean of the two years' RPK, so the contributions sum to the total change with no
    residual (Ang, "The LMDI approach to decomposition analysis", 2005).
    """
    measure_cols = (DEPARTURES, DISTANCE, "ask", "rpk")
    valid_flights = flights.filter(
        all_non_empty(CARRIER) & is_valid_period() & is_positive(*measure_cols)
    )
    yearly = aggregate_by(
        valid_flights, [CARRIER, YEAR], **{name: F.sum(name) for name in measure_cols}
    )
    prior_year_window = Window.partitionBy(CARRIER).orderBy(YEAR).rangeBetween(-1, -1)
    log_factors = {
        name: F.log(F.expr(factor)) for name, factor in GROWTH_FACTORS.items()
    }
    log_changes = {
        name: value - F.max(value).over(prior_year_window)
        for name, value in log_factors.items()
    }
    yearly = yearly.withColumns(
        {"rpk_before": F.max("rpk").over(prior_year_window), **log_changes}
    )
    rpk_change = F.col("rpk") - F.col("rpk_before")
    log_mean = F.coalesce(
        F.try_divide(rpk_change, F.log(F.col("rpk") / F.col("rpk_before"))), "rpk"
    )
    contributions = ((log_mean * F.col(name)).alias(name) for name in GROWTH_FACTORS)
    with_prior_year = yearly.dropna(subset="rpk_before")
    return with_prior_year.select(
        CARRIER, YEAR, "rpk", rpk_change.alias("rpk_change"), *contributions
    )


def run_carrier_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each carrier's yearly load, stage length, speed and fuel ratios."""
    return carrier_efficiency(read_flights(spark, data_dir))


def run_top_cargo_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each year's top 150 routes by freight and mail weight."""
    return select_top_cargo_lanes(read_flights(spark, data_dir))


def run_load_factor_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute load factors by stage length and year."""
    return compute_load_factor_by_distance(read_flights(spark, data_dir))


def run_growth_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose carrier RPK growth into departures, stage length, aircraft size and load factor."""
    return decompose_growth(read_flights(spark, data_dir))
