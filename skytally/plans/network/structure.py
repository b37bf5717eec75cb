"""Network structure: connected components, k-cores, hub connectivity and communities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.aggregates import aggregate_by, with_group_totals
from skytally.operators.graph.communities import modularity_communities
from skytally.operators.graph.components import connected_components
from skytally.operators.graph.cores import core_numbers
from skytally.operators.graph.triads import count_two_step_paths
from skytally.operators.pinning import checkpoint_with_metrics
from skytally.plans.dimensions.airports import summarize_airports
from skytally.plans.layers.staging import read_flights
from skytally.plans.scope import (
    undirected_airport_pair,
    has_distinct_endpoints,
    has_departures,
)
from skytally.schema import DESTINATION, ORIGIN, PAID_PASSENGERS, YEAR


def to_edges(flights: DataFrame) -> DataFrame:
    """Return the rows between two distinct airports, with their codes renamed to `src` and `dst`."""
    edges = flights.filter(has_distinct_endpoints())
    return edges.withColumnsRenamed({ORIGIN: "src", DESTINATION: "dst"})


def flown_links(flights: DataFrame) -> DataFrame:
    """Apply `to_edges` to the rows with at least one departure."""
    return to_edges(flights.filter(has_departures()))


def find_network_components(flights: DataFrame) -> DataFrame:
    """Find each airport's connected component per year, and flag the year's largest component."""
    components = checkpoint_with_metrics(
        connected_components(flown_links(flights), [YEAR])
    )
    largest_component = F.min_by(
        "component", F.struct(-F.col("component_size"), "component")
    )
    return with_group_totals(
        components, [YEAR], main=largest_component
    ).frame.selectExpr(
        YEAR,
        "node as airport",
        "component",
        "component_size",
        "component = main as in_main",
    )


def network_core(flights: DataFrame) -> DataFrame:
    """Compute each airport's core number: the largest k for which it belongs to a subgraph where
    every airport has at least k neighbours.
    """
    cores = core_numbers(flown_links(flights), [YEAR])
    return cores.selectExpr(
        YEAR, "node as airport", "neighbours", "core as core_number"
    )


def compute_hub_connectivity(flights: DataFrame) -> DataFrame:
    """Count the one-stop connections through each airport, and those with no direct alternative."""
    return count_two_step_paths(flown_links(flights), [YEAR]).selectExpr(
        YEAR,
        "node as airport",
        "in_degree as origins",
        "out_degree as destinations",
        "paths as connections",
        "open_paths as indirect_connections",
    )


def airport_communities(flights: DataFrame) -> DataFrame:
    """Detect communities across all years, with modularity at least that of the official regions."""
    pair_traffic = flights.filter(has_distinct_endpoints()).select(
        undirected_airport_pair().alias("pair"), PAID_PASSENGERS
    )
    edges = aggregate_by(
        pair_traffic, ["pair.src", "pair.dst"], weight=F.sum(PAID_PASSENGERS)
    ).filter("weight > 0")
    regions = summarize_airports(flights, ["regiao"]).selectExpr(
        "sigla as node", "regiao as group"
    )
    return modularity_communities(edges, regions).withColumnRenamed("node", "airport")


def run_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each year's connected components to identify airports outside the main network."""
    return find_network_components(read_flights(spark, data_dir))


def run_network_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-core decomposition of each year's airport network."""
    return network_core(read_flights(spark, data_dir))


def run_hub_connectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the one-stop connections each airport offers per year."""
    return compute_hub_connectivity(read_flights(spark, data_dir))


def run_airport_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect airport communities from passenger traffic."""
    return airport_communities(read_flights(spark, data_dir))
