"""Annual traffic by airport, state pair and country pair."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.cells import all_non_empty
from skytally.functions.measures import finite, total
from skytally.operators.aggregates import aggregate_by, with_group_totals
from skytally.operators.pinning import checkpoint_with_metrics
from skytally.operators.ranking import with_rank
from skytally.plans.layers.staging import read_flights
from skytally.plans.scope import explode_endpoints, has_route
from skytally.schema import (
    CARGO,
    CARRIER,
    DEPARTURES,
    DESTINATION,
    DESTINATION_COUNTRY,
    DESTINATION_STATE,
    NATIONALITY,
    ORIGIN_COUNTRY,
    ORIGIN_STATE,
    PAID_PASSENGERS,
    SERVICE_KEYS,
    YEAR,
)


def aggregate_annual_airport_traffic(flights: DataFrame) -> DataFrame:
    """Compute each airport's annual two-way traffic, destination and carrier counts, and rank."""
    services = aggregate_by(
        flights.filter(has_route()),
        [YEAR, *SERVICE_KEYS],
        paid=F.sum(PAID_PASSENGERS),
        flown=F.sum(DEPARTURES),
    )
    is_outbound = F.col("leaving")
    destination = F.col(DESTINATION)
    airports = aggregate_by(
        services.select("*", explode_endpoints()),
        [YEAR, "airport"],
        boarded=total("paid", is_outbound),
        landed=total("paid", ~is_outbound),
        departures=total("flown", is_outbound),
        arrivals=total("flown", ~is_outbound),
        destinations=F.count_distinct(
            F.when(destination != F.col("airport"), destination)
        ),
        carriers=F.count_distinct(CARRIER),
        handled=total("paid"),
    )
    ranked = with_rank(
        checkpoint_with_metrics(airports), [YEAR], "handled", "traffic_rank"
    ).frame
    return ranked.drop("handled")


def build_state_flow_matrix(flights: DataFrame) -> DataFrame:
    """Compute passengers per state pair, with the reverse flow and origin and destination shares.

    Uses the same source rows as the route mart, but avoids its thirteen-column grouping.
    """
    state_cols = (ORIGIN_STATE, DESTINATION_STATE)
    domestic = flights.filter(has_route() & all_non_empty(*state_cols))
    passengers = F.col("paid_passengers")
    flows = checkpoint_with_metrics(
        aggregate_by(
            domestic, [YEAR, *state_cols], paid_passengers=total(PAID_PASSENGERS)
        )
    )
    flows = with_group_totals(flows, [YEAR, ORIGIN_STATE], leaving=F.sum(passengers))
    flows = with_group_totals(
        flows, [YEAR, DESTINATION_STATE], reaching=F.sum(passengers)
    )
    two_way_total = F.sum(passengers).over(
        Window.partitionBy(YEAR, F.least(*state_cols), F.greatest(*state_cols))
    )
    is_intrastate = F.col(ORIGIN_STATE) == F.col(DESTINATION_STATE)
    return flows.frame.select(
        YEAR,
        *state_cols,
        passengers,
        F.when(is_intrastate, passengers)
        .otherwise(two_way_total - passengers)
        .alias("return_passengers"),
        F.try_divide(passengers, "leaving").alias("origin_share"),
        F.try_divide(passengers, "reaching").alias("destination_share"),
    )


def aggregate_country_pair_traffic(flights: DataFrame) -> DataFrame:
    """Aggregate annual traffic in both directions per country pair and carrier nationality."""
    country_cols = (ORIGIN_COUNTRY, DESTINATION_COUNTRY)
    origin, destination = map(F.col, country_cols)
    pair_keys = [
        F.least(*country_cols).alias("country_a"),
        F.greatest(*country_cols).alias("country_b"),
    ]
    markets = aggregate_by(
        flights.filter(all_non_empty(*country_cols) & (origin != destination)),
        [YEAR, *pair_keys, NATIONALITY],
        passengers_a_to_b=total(PAID_PASSENGERS, origin < destination),
        passengers_b_to_a=total(PAID_PASSENGERS, origin > destination),
        cargo_kg=total(finite(CARGO)),
    )
    passengers = F.col("passengers_a_to_b") + F.col("passengers_b_to_a")
    with_totals = with_group_totals(
        checkpoint_with_metrics(markets),
        [YEAR, "country_a", "country_b"],
        whole=F.sum(passengers),
    )
    return with_totals.frame.withColumn(
        "passenger_share", F.try_divide(passengers, "whole")
    ).drop("whole")


def run_airport_traffic_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports each year by passengers in both directions."""
    return aggregate_annual_airport_traffic(read_flights(spark, data_dir))


def run_state_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual passenger flows between states."""
    return build_state_flow_matrix(read_flights(spark, data_dir))


def run_country_pair_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic per international market, split between national and foreign carriers."""
    return aggregate_country_pair_traffic(read_flights(spark, data_dir))
