"""Approximate betweenness centrality of a single undirected graph, within a given error.

A breadth-first search from a root counts shortest paths in a forward pass and accumulates node
dependencies in a backward pass (Brandes, "A faster algorithm for betweenness centrality", 2001).
Roots are sampled until the error bound is met (Brandes and Pich, 2007) or all nodes have been used.
They are sampled in order of node hash, so results are deterministic.

Each leaf node is first collapsed into its only neighbour, which gains weight as a target and
replaces it as a root. The searches for a bounded batch of roots advance together, level by level,
over links partitioned across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.measures import null_to_zero
from skytally.operators.aggregates import aggregate_by
from skytally.operators.graph.links import with_reverse_links
from skytally.operators.graph.panels import BLOCK_NODES, BlockGraph, sum_dependencies
from skytally.operators.pinning import Pinned, checkpoint_with_metrics, checkpoint_state

INITIAL_SAMPLE_SIZE = 2048
BATCH_ROWS = 200_000_000
# The error bound must hold at this many standard errors: about one node in 150,000 exceeds it.
_STANDARD_ERRORS = 4.5


def _folded(links: DataFrame, block_nodes: int) -> tuple[Pinned, BlockGraph]:
    """Collapse leaf nodes. Return all nodes, each with its representative (`anchor`), and the graph
    of non-leaf nodes, each with the number of nodes it represents (`weight`).
    """
    undirected = checkpoint_with_metrics(
        with_reverse_links(links.select("src", "dst").filter("src != dst")).distinct()
    )
    nodes = checkpoint_with_metrics(
        aggregate_by(
            undirected.frame, ["src"], neighbours=F.count("*"), lowest=F.min("dst")
        ).selectExpr(
            "src as node",
            "neighbours",
            "neighbours = 1 as is_folded",
            "if(neighbours = 1, lowest, src) as anchor",
            "shiftrightunsigned(xxhash64(src), 11) / pow(2, 53) as draw",
        )
    )
    inner_nodes = aggregate_by(
        nodes.frame, ["anchor"], weight=F.count("*"), is_inner=~F.min("is_folded")
    )
    inner_nodes = checkpoint_with_metrics(
        inner_nodes.filter("is_inner").selectExpr("anchor as node", "weight")
    )
    return nodes, BlockGraph.of(inner_nodes, undirected, block_nodes)


def _accumulate_dependencies(
    sums: Pinned, sampled_nodes: DataFrame, graph: BlockGraph
) -> Pinned:
    """Search from `sampled_nodes` and add each node's dependencies and their squares to `sums`."""
    roots = aggregate_by(
        sampled_nodes, ["anchor"], searches=F.count("*"), folded=F.count_if("is_folded")
    )
    batch_sums = graph.dependencies(
        checkpoint_with_metrics(roots.withColumnRenamed("anchor", "node"))
    )
    sums = sums.replaced_by(sum_dependencies(batch_sums.frame.union(sums.frame)))
    batch_sums.release()
    return sums


def betweenness(
    links: DataFrame,
    error: float,
    first_searches: int = INITIAL_SAMPLE_SIZE,
    batch_rows: int = BATCH_ROWS,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return each node's degree (`neighbours`) and `betweenness`: the fraction of shortest paths
    that pass through it, averaged over all pairs of other nodes.

    The required sample size is estimated from the variance of the initial `first_searches`
    searches. Each batch covers about `batch_rows` (root, node) pairs, and each task handles about
    `block_nodes` nodes.
    """
    nodes, graph = _folded(links, block_nodes)
    population = max(nodes.rows, 1)
    num_targets = max(nodes.rows - 2, 1)
    sums = checkpoint_state(
        graph.nodes.frame.selectExpr("block", "slot", "0d as sum", "0d as squares")
    )
    sampled_fraction = 0.0
    sample_size = 0
    required_size = first_searches
    while sampled_fraction < 1 and sample_size < required_size:
        # Oversample by 10% so that random variation rarely leaves the sample too small.
        batch_size = min(
            1.1 * required_size - sample_size,
            population,
            max(1, batch_rows / population),
        )
        lower_bound = sampled_fraction
        sampled_fraction = sampled_fraction + batch_size / population
        sampled_nodes = nodes.frame.filter(
            (F.col("draw") >= lower_bound) & (F.col("draw") < sampled_fraction)
        )
        sums = _accumulate_dependencies(sums, sampled_nodes, graph)
        sample_size += sampled_nodes.count()
        max_sum_of_squares = sums.frame.selectExpr(
            f"max(squares - try_divide(sum * sum, {sample_size}))"
        ).first()
        variance = (max_sum_of_squares[0] or 0) / max(sample_size, 1) / num_targets**2
        size_with_replacement = variance * (_STANDARD_ERRORS / error) ** 2
        required_size = max(
            first_searches,
            size_with_replacement / (1 + size_with_replacement / population),
        )
    graph.links.release()

    num_other_roots = sample_size - (F.col("draw") < sampled_fraction).cast("int")
    estimate = F.round(
        null_to_zero(F.try_divide("sum", num_other_roots)) / num_targets, 10
    ).alias("betweenness")
    node_sums = graph.nodes.frame.join(sums.for_join(), ["block", "slot"]).select(
        "node", "sum"
    )
    return nodes.frame.join(node_sums, "node", "left").select(
        "node", "neighbours", estimate
    )
