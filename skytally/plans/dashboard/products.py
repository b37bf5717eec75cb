"""DataFrame transformations that build the dashboard's data products."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.cells import all_non_empty
from skytally.functions.json_text import nullify_non_finite
from skytally.functions.measures import null_to_zero
from skytally.operators.aggregates import aggregate_by, with_group_totals
from skytally.operators.pinning import Pinned, checkpoint_with_metrics
from skytally.operators.ranking import ascending, top_n_per_group
from skytally.plans.layers.coordinates import with_coordinates
from skytally.plans.layers.marts import roll_up_routes
from skytally.schema import (
    CARRIER,
    CARRIER_NAME,
    ENDPOINT_COLUMNS,
    FLIGHT_NATURE,
    ORIGIN_REGION,
    ORIGIN_STATE,
    PAID_PASSENGERS,
    PERIOD_KEYS,
    ROUTE_KEYS,
    ROUTE_YEAR_KEYS,
    TOTAL_PASSENGERS,
    YEAR,
)

TOP_ROUTES_LIMIT = 150
TOP_CARRIERS_LIMIT = 5
ANNUAL_ROUTE_KEYS = (YEAR, FLIGHT_NATURE, *ENDPOINT_COLUMNS)
REGIONAL_KEYS = (*PERIOD_KEYS, ORIGIN_STATE, ORIGIN_REGION)


def aggregate_annual_routes(routes: DataFrame) -> DataFrame:
    """Roll up the route mart by year. An airport pair has one row per flight nature and spelling."""
    return roll_up_routes(routes, ANNUAL_ROUTE_KEYS)


def route_sort_order() -> list[Column]:
    """Return the sort order for a year's routes: passengers descending, with ties broken by key."""
    return [F.desc(TOTAL_PASSENGERS), *ascending(ANNUAL_ROUTE_KEYS[1:])]


def select_top_routes(routes: DataFrame, limit: int = TOP_ROUTES_LIMIT) -> DataFrame:
    """Return each year's top `limit` routes by passengers, with their `route_rank`."""
    return top_n_per_group(
        aggregate_annual_routes(routes), [YEAR], route_sort_order(), limit, "route_rank"
    )


def build_top_routes_annual(
    routes: DataFrame, coordinates: DataFrame, limit: int = TOP_ROUTES_LIMIT
) -> DataFrame:
    """Build the route map dataset, joining coordinates only after selecting the top routes."""
    top_routes = checkpoint_with_metrics(
        select_top_routes(routes, limit).drop("route_rank")
    )
    codes = top_routes.frame.select(F.explode(F.array(*ROUTE_KEYS)).alias("ident"))
    # Spark pushes this semi join below the deduplication by airport code, so few rows are shuffled.
    route_coordinates = coordinates.join(
        codes.hint("broadcast") if top_routes.small else codes, "ident", "semi"
    )
    return nullify_non_finite(with_coordinates(top_routes.frame, route_coordinates))


def get_top_route_keys(routes: DataFrame, limit: int = TOP_ROUTES_LIMIT) -> Pinned:
    """Return the distinct (year, origin, destination) keys of the top routes."""
    return checkpoint_with_metrics(
        select_top_routes(routes, limit).select(*ROUTE_YEAR_KEYS).distinct()
    )


def route_key() -> Column:
    """Build the dashboard's lookup key for a route's carriers, such as `2019|AAAA|BBBB`."""
    return F.concat_ws("|", *ROUTE_YEAR_KEYS)


def filter_to_top_routes(flights: DataFrame, top_routes: Pinned) -> DataFrame:
    """Semi-join flights to the top routes on year and airport pair, keeping each matching row once."""
    return flights.join(
        top_routes.for_join().select(*ROUTE_YEAR_KEYS),
        list(ROUTE_YEAR_KEYS),
        "left_semi",
    )


def carrier_passengers(flights: DataFrame) -> DataFrame:
    """Sum paid passengers by year, route, carrier code and carrier name."""
    return aggregate_by(
        flights,
        [*ROUTE_YEAR_KEYS, CARRIER, CARRIER_NAME],
        **{PAID_PASSENGERS: F.sum(PAID_PASSENGERS)}
    )


def compute_carrier_shares(flights: DataFrame, top_routes: Pinned) -> DataFrame:
    """Compute each carrier's paid passengers per top route and its fraction of the total (`pct`).

    Flights are filtered to the top routes before aggregation, so no other rows are shuffled.
    """
    carrier_totals = checkpoint_with_metrics(
        carrier_passengers(filter_to_top_routes(flights, top_routes))
    )
    shares = with_group_totals(
        carrier_totals, ROUTE_YEAR_KEYS, route_paid=F.sum(PAID_PASSENGERS)
    ).frame
    return shares.withColumn("pct", F.try_divide(PAID_PASSENGERS, "route_paid")).drop(
        "route_paid"
    )


def select_top_carriers(
    shares: DataFrame, limit: int = TOP_CARRIERS_LIMIT
) -> DataFrame:
    """Return each route's top carriers with their rank in `place`. Null counts rank below 0."""
    sort_order = [
        F.desc_nulls_last(PAID_PASSENGERS),
        *ascending([CARRIER, CARRIER_NAME]),
    ]
    return top_n_per_group(shares, ROUTE_YEAR_KEYS, sort_order, limit, "place")


def build_route_carrier_share(
    flights: DataFrame, top_routes: Pinned, limit: int = TOP_CARRIERS_LIMIT
) -> DataFrame:
    """Build one row per top route and year, with its top carriers in the ranked array `empresas`.

    A null passenger count is reported as 0 with a null share.
    """
    top_carriers = select_top_carriers(
        compute_carrier_shares(flights, top_routes), limit
    )
    code = F.col(CARRIER).alias("sigla")
    name = F.col(CARRIER_NAME).alias("nome")
    entry = F.struct(
        code, name, null_to_zero(PAID_PASSENGERS).alias(PAID_PASSENGERS), "pct"
    )
    ranked = F.sort_array(F.collect_list(F.struct("place", entry.alias("entry"))))
    return aggregate_by(
        top_carriers, ROUTE_YEAR_KEYS, route_key=route_key(), empresas=ranked["entry"]
    )


def build_regional_monthly(
    routes: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Build monthly totals by origin state and region. Foreign origins have no state and are excluded."""
    domestic_origins = routes.filter(all_non_empty(ORIGIN_STATE))
    return nullify_non_finite(
        roll_up_routes(domestic_origins, [*extra_keys, *REGIONAL_KEYS])
    )
