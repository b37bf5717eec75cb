"""Traffic coverage and year-over-year rank changes of the route map's top-N routes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.measures import total
from skytally.operators.aggregates import aggregate_by, with_group_totals
from skytally.operators.pinning import checkpoint_with_metrics
from skytally.operators.ranking import top_n_per_group, with_running_totals
from skytally.plans.dashboard import products
from skytally.plans.layers.marts import read_routes
from skytally.plans.year_pairs import compare_year_over_year
from skytally.schema import (
    ROUTE_KEYS,
    ROUTE_YEAR_KEYS,
    TOTAL_FREE_PASSENGERS,
    TOTAL_PAID_PASSENGERS,
    TOTAL_PASSENGERS,
    YEAR,
)


def rank_routes(routes: DataFrame) -> DataFrame:
    """Return passengers and `route_rank` for every annual route, including those outside the top N."""
    annual = products.aggregate_annual_routes(routes).select(
        *products.ANNUAL_ROUTE_KEYS, TOTAL_PASSENGERS
    )
    sort_order = products.route_sort_order()
    return with_running_totals(
        checkpoint_with_metrics(annual), [YEAR], sort_order, route_rank=F.lit(1)
    ).frame


def compute_top_routes_coverage(
    routes: DataFrame, limit: int = products.TOP_ROUTES_LIMIT
) -> DataFrame:
    """Compute the top routes' yearly passenger share and the route count needed to reach 80 percent.

    Routes with equal passenger counts are interchangeable here, so only distinct counts are sorted.
    """
    route_size = F.col(TOTAL_PASSENGERS).alias("size")
    histogram = checkpoint_with_metrics(
        aggregate_by(
            products.aggregate_annual_routes(routes), [YEAR, route_size], n=F.count("*")
        )
    )
    bin_passengers = F.col("size") * F.col("n")
    histogram = with_running_totals(
        histogram, [YEAR], [F.desc("size")], ranked=F.col("n"), covered=bin_passengers
    )
    histogram = with_group_totals(
        histogram, [YEAR], routes=F.sum("n"), passengers=F.sum(bin_passengers)
    ).frame
    top_passengers = F.expr(
        f"sum(size * greatest(0, least(n, {limit} - (ranked - n))))"
    )
    # Cumulative passengers above the 80% threshold. Integer arithmetic keeps it exact at any scale.
    histogram = histogram.withColumn(
        "spare", F.expr("covered - (passengers - passengers div 5)")
    )
    crosses_threshold = "passengers > 0 and spare >= 0 and spare < size * n"
    return aggregate_by(
        histogram,
        [YEAR, "routes", "passengers"],
        top_passengers=top_passengers,
        top_share=F.when(
            F.col("passengers") > 0, F.try_divide(top_passengers, "passengers")
        ),
        routes_for_80=F.expr(
            f"min(if({crosses_threshold}, ranked - spare div size, null))"
        ),
    )


def compute_top_route_rank_changes(
    routes: DataFrame, limit: int = products.TOP_ROUTES_LIMIT
) -> DataFrame:
    """Return airport pairs that entered, left or stayed in the top N, with both years' best ranks."""
    ranks = compare_year_over_year(rank_routes(routes), ROUTE_KEYS, "route_rank", F.min)
    is_top = F.col("current") <= limit
    was_top = F.col("previous") <= limit
    return ranks.filter(is_top | was_top).select(
        *ROUTE_YEAR_KEYS,
        F.col("current").alias("route_rank"),
        F.col("previous").alias("previous_rank"),
        F.when(is_top & was_top, "stayed")
        .when(is_top, "entered")
        .otherwise("left")
        .alias("status"),
    )


def find_routes_missing_from_map(
    routes: DataFrame, limit: int = products.TOP_ROUTES_LIMIT
) -> DataFrame:
    """Find airport pairs that rank in a year's top N by actual traffic but are missing from the map.

    The map ranks each spelling and flight nature of a pair separately, and excludes months that lack
    either the paid or free passenger count. `variants` and `uncounted_passengers` identify the cause.
    """
    all_passengers = total(TOTAL_PAID_PASSENGERS) + total(TOTAL_FREE_PASSENGERS)
    measures = {"everyone": all_passengers, TOTAL_PASSENGERS: total(TOTAL_PASSENGERS)}
    annual = checkpoint_with_metrics(
        aggregate_by(routes, products.ANNUAL_ROUTE_KEYS, **measures)
    ).frame
    map_routes = top_n_per_group(
        annual, [YEAR], products.route_sort_order(), limit, "route_rank"
    )
    pairs = aggregate_by(
        annual,
        ROUTE_YEAR_KEYS,
        passengers=F.sum("everyone"),
        variants=F.count("*"),
        uncounted_passengers=F.sum("everyone") - F.sum(TOTAL_PASSENGERS),
    )
    top_pairs = top_n_per_group(
        pairs, [YEAR], [F.desc("passengers"), *ROUTE_KEYS], limit, "true_rank"
    )
    return top_pairs.join(
        map_routes.select(*ROUTE_YEAR_KEYS), list(ROUTE_YEAR_KEYS), "left_anti"
    )


def run_top_routes_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each year's traffic covered by the top 150 routes."""
    return compute_top_routes_coverage(read_routes(spark, data_dir))


def run_top_route_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which routes entered, left or moved within the top 150 from year to year."""
    return compute_top_route_rank_changes(read_routes(spark, data_dir))


def run_routes_missing_from_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find busy routes left off the map due to spelling variants or missing free-passenger counts."""
    return find_routes_missing_from_map(read_routes(spark, data_dir))
