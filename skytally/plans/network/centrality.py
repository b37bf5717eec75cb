"""Airport centrality measures: PageRank and betweenness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.aggregates import aggregate_by
from skytally.operators.graph.betweenness import betweenness
from skytally.operators.graph.pagerank import pagerank
from skytally.plans.layers.staging import read_flights
from skytally.plans.network.structure import to_edges, flown_links
from skytally.schema import PAID_PASSENGERS, YEAR


def airport_pagerank(flights: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each airport's PageRank per year, with edges weighted by paid passengers."""
    edges = aggregate_by(
        to_edges(flights), [YEAR, "src", "dst"], weight=F.sum(PAID_PASSENGERS)
    )
    return pagerank(edges.filter("weight > 0"), [YEAR], damping).withColumnRenamed(
        "node", "airport"
    )


def airport_betweenness(flights: DataFrame, error_tolerance: float = 0.02) -> DataFrame:
    """Estimate the share of unweighted shortest paths through each airport, across all years."""
    return betweenness(flown_links(flights), error_tolerance).withColumnRenamed(
        "node", "airport"
    )


def run_airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute passenger-weighted PageRank per airport and year."""
    return airport_pagerank(read_flights(spark, data_dir))


def run_airport_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each airport's betweenness centrality."""
    return airport_betweenness(read_flights(spark, data_dir))
